WITH sides AS (
    SELECT unnest([250000, 1000]) AS max_rows, 'table' AS side, complaint_id FROM complaints
    UNION ALL
    SELECT max_rows, 'sample', complaint_id FROM {{stable_sample}}
), aged AS (
    SELECT *, max(date_received) OVER (PARTITION BY max_rows, side) - date_received AS age
    FROM sides JOIN {{derived_complaints}} USING (complaint_id)
), tallies AS (
    SELECT max_rows, side, product, issue, count(*) FILTER (age < 90) AS r,
        count(*) FILTER (age // 90 = 1) AS p, count(*) FILTER (age < 90 AND is_timely = 0) AS u,
        max(r) OVER (PARTITION BY max_rows, side) AS m
    FROM aged
    GROUP BY max_rows, side, product, issue
), listed AS (
    SELECT *, row_number() OVER (
        PARTITION BY max_rows, side ORDER BY risk_score DESC, product, issue NULLS FIRST
    )::INTEGER AS place
    FROM {{risk_measures}}
    WHERE risk_score IS NOT NULL
    QUALIFY place <= 25
)
SELECT max_rows, product, issue,
    max(place) FILTER (side = 'table') AS table_position,
    max(risk_score) FILTER (side = 'table') AS table_score,
    max(place) FILTER (side = 'sample') AS sample_position,
    max(risk_score) FILTER (side = 'sample') AS sample_score
FROM listed
GROUP BY ALL
