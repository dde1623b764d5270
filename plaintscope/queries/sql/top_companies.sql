WITH totals AS (
    SELECT view_id, company, count(*) AS n, 20000 * sum(is_timely) AS timely
    FROM {{filter_view}}
    GROUP BY ALL
)
SELECT view_id, company, n AS complaints,
    ((timely + n) // (2 * n) - (timely % (4 * n) = n)::INT) / 1e2 AS timely_pct,
    row_number() OVER (PARTITION BY view_id ORDER BY n DESC, company)::INTEGER AS position
FROM totals
WHERE n >= 25
QUALIFY position <= 25
