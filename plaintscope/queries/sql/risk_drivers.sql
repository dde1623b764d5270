WITH mentions AS (
    SELECT risk.product, risk.issue, risk.recent_90d AS pair_recent, age,
        unnest(['company', 'state']) AS dimension, unnest([company, state]) AS value
    FROM {{emerging_risks}} risk JOIN {{aged_complaints}} c
        ON c.product = risk.product AND c.issue IS NOT DISTINCT FROM risk.issue
), counts AS (
    SELECT * EXCLUDE (age), count(*) FILTER (age < 90) AS r, count(*) FILTER (age // 90 = 1) AS p
    FROM mentions
    GROUP BY ALL
)
SELECT product, issue, dimension,
    row_number() OVER (
        PARTITION BY product, issue, dimension ORDER BY r - p DESC, value NULLS FIRST
    )::INTEGER AS position,
    value, r AS recent_90d, p AS prior_90d, r - p AS increase, r / pair_recent AS recent_share
FROM counts
WHERE r > 0
QUALIFY position <= 5
