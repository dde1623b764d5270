WITH classes AS (
    SELECT received_relief, count(*) AS row_count, sum(row_count) OVER () AS n,
        20000 * sum(row_count * received_relief) OVER () AS relief
    FROM {{label_outcomes}}
    GROUP BY received_relief
)
SELECT received_relief, row_count, row_count / n AS share, n / (2 * row_count) AS weight,
    ((relief + n) // (2 * n) - (relief % (4 * n) = n)::INT) / 1e4 AS positive_rate
FROM classes
