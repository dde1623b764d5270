WITH offered AS (
    SELECT *, unnest([250000, 1000]) AS max_rows FROM {{derived_complaints}}
), mentions AS (
    SELECT max_rows, sample_key, unnest(['product', 'state', 'year_month']) AS field,
        unnest([offered.product, state, year_month]) AS value
    FROM offered LEFT JOIN {{stable_sample}} USING (max_rows, complaint_id)
), counts AS (
    SELECT max_rows, field, value, count(*) AS table_rows, count(sample_key) AS sample_rows
    FROM mentions
    GROUP BY ALL
)
SELECT *, table_rows / sum(table_rows) OVER w AS table_share,
    sample_rows / sum(sample_rows) OVER w AS sample_share,
    sample_rows * sum(table_rows) OVER w / sum(sample_rows) OVER w AS estimated_rows
FROM counts
WINDOW w AS (PARTITION BY max_rows, field)
