WITH leaders AS (
    SELECT * FROM {{emerging_risks}} ORDER BY risk_score DESC, product, issue NULLS FIRST LIMIT 7
)
SELECT row_number() OVER (ORDER BY risk_score, product DESC, issue DESC NULLS LAST)::INTEGER
        AS position,
    coalesce(array_to_string(regexp_extract_all(product, '[^\pZ\t-\r\x1c-\x1f\x85]+')[:3], ' '), '')
        || ' — ' || issue[:30] AS label,
    risk_score AS value
FROM leaders
