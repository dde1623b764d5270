WITH versions AS (
    SELECT complaint_id, company_response, revised_at, update_id FROM {{usable_updates}}
    UNION ALL
    SELECT complaint_id, company_response, NULL, NULL FROM complaints
), marked AS (
    SELECT *, row_number() OVER w AS place,
        lag([company_response]) OVER w IS DISTINCT FROM [company_response] AS is_change
    FROM versions
    WINDOW w AS (PARTITION BY complaint_id ORDER BY revised_at NULLS FIRST, update_id)
), numbered AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY complaint_id ORDER BY place)::INTEGER AS spell
    FROM marked
), spells AS (
    SELECT complaint_id, spell, company_response,
        first(revised_at ORDER BY place) AT TIME ZONE 'UTC' AS valid_from, count(*) AS n
    FROM numbered
    GROUP BY ALL
)
SELECT * EXCLUDE (n), lead(valid_from) OVER (PARTITION BY complaint_id ORDER BY spell) AS valid_to,
    n AS versions
FROM spells
