WITH totals AS (
    SELECT company, count(*) AS n, sum(is_timely) AS timely, sum(has_narrative) AS told,
        sum(response_days) AS delay, count(response_days) AS routed
    FROM {{derived_complaints}}
    GROUP BY ALL
)
SELECT company, n AS complaints,
    (20000 * timely + n) // (2 * n) / 1e2 AS timely_pct,
    sign(delay) * ((200 * abs(delay) + routed) // (2 * routed)) / 1e2 AS avg_days_to_route,
    (20000 * told + n) // (2 * n) / 1e2 AS narrative_pct
FROM totals
WHERE n >= 100
