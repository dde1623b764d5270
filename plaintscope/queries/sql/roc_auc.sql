-- The Mann-Whitney statistic, from doubled mid-ranks.
WITH ranked AS (
    SELECT *, rank() OVER w + count(*) OVER w AS twice_rank
    FROM {{label_predictions}}
    WINDOW w AS (PARTITION BY model_version ORDER BY probability)
), totals AS (
    SELECT model_version, sum(received_relief) AS pos, sum(1 - received_relief) AS neg,
        20000 * (sum(twice_rank * received_relief) - pos * (pos + 1)) AS a,
        nullif(2 * pos * neg, 0) AS b
    FROM ranked
    GROUP BY model_version
)
SELECT model_version, pos::BIGINT AS positives, neg::BIGINT AS negatives,
    ((a + b) // (2 * b) - (a % (4 * b) = b)::INT) / 1e4 AS roc_auc
FROM totals
