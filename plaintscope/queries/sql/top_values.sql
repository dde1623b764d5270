WITH mentions AS (
    SELECT view_id, unnest(['product', 'issue']) AS field, unnest([product, issue]) AS value
    FROM {{filter_view}}
)
SELECT view_id, field, value, count(*) AS complaints,
    row_number() OVER (PARTITION BY view_id, field ORDER BY count(*) DESC, value)::INTEGER
        AS position
FROM mentions
WHERE value IS NOT NULL
GROUP BY view_id, field, value
QUALIFY position <= 12
