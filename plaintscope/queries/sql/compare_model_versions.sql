WITH verdicts AS (
    SELECT model_version, complaint_id, prediction = received_relief AS hit,
        (probability - received_relief) ** 2 AS loss
    FROM {{label_predictions}}
)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS shared,
    count(*) FILTER (a.hit AND b.hit) AS both_right,
    count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
    count(*) FILTER (NOT a.hit AND b.hit) AS only_b_right,
    count(*) FILTER (NOT a.hit AND NOT b.hit) AS neither_right,
    avg(a.loss) AS brier_a, avg(b.loss) AS brier_b
FROM verdicts a JOIN verdicts b
    ON a.complaint_id = b.complaint_id AND a.model_version < b.model_version
GROUP BY ALL
