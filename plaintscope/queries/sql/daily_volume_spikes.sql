WITH daily AS (
    SELECT company, date_received, count(*) AS n FROM complaints GROUP BY ALL
), compared AS (
    SELECT *, coalesce(sum(n) OVER (
        PARTITION BY company ORDER BY date_received
        RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ), 0)::BIGINT AS baseline_90d
    FROM daily
)
SELECT company, date_received, n AS complaints, baseline_90d,
    n / (greatest(baseline_90d, 10) / 90) AS ratio,
    n >= 25 AND 30 * n >= greatest(baseline_90d, 10)
        AND date_received >= (SELECT min(date_received) FROM daily) + 90 AS is_spike
FROM compared
