WITH points AS (
    SELECT DISTINCT model_version, probability AS threshold,
        (sum(received_relief) OVER w)::BIGINT AS tp, (sum(1 - received_relief) OVER w)::BIGINT AS fp
    FROM {{label_predictions}}
    WINDOW w AS (PARTITION BY model_version ORDER BY probability DESC)
)
SELECT *, tp / (tp + fp) AS "precision",
    tp / nullif(max(tp) OVER (PARTITION BY model_version), 0) AS recall,
    fp / nullif(max(fp) OVER (PARTITION BY model_version), 0) AS false_positive_rate
FROM points
