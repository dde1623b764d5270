WITH judged AS (
    SELECT *, unnest([0, 1]) AS class FROM {{label_predictions}}
), classes AS (
    SELECT model_version, class,
        count(*) FILTER (received_relief = class) AS n,
        coalesce(avg((received_relief = class)::INT) FILTER (prediction = class), 0) AS p,
        coalesce(avg((prediction = class)::INT) FILTER (received_relief = class), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM judged
    GROUP BY model_version, class
), overall AS (
    SELECT model_version, avg((prediction = received_relief)::INT) AS a FROM judged GROUP BY ALL
)
SELECT model_version, class::VARCHAR AS label, p AS "precision", r AS recall, f AS f1_score,
    n::DOUBLE AS support
FROM classes
UNION ALL
SELECT model_version, 'accuracy', a, a, a, a FROM overall
UNION ALL
SELECT model_version, 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM classes GROUP BY 1
UNION ALL
SELECT model_version, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
    sum(n)
FROM classes
GROUP BY 1
