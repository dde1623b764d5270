WITH sorted AS (
    SELECT company, count(*) AS n, count(response_days) AS routed,
        list(response_days ORDER BY response_days) FILTER (response_days IS NOT NULL) AS delays
    FROM {{derived_complaints}}
    GROUP BY company
)
SELECT company, n AS complaints, routed,
    delays[(50 * routed + 99) // 100] AS p50_days,
    delays[(90 * routed + 99) // 100] AS p90_days,
    delays[(99 * routed + 99) // 100] AS p99_days,
    delays[routed] AS max_days
FROM sorted
WHERE n >= 100
