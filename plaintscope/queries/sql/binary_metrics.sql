WITH counts AS (
    SELECT model_version,
        count(*) FILTER (prediction = 1 AND received_relief = 1) AS tp,
        count(*) FILTER (prediction = 1 AND received_relief = 0) AS fp,
        count(*) FILTER (prediction = 0 AND received_relief = 1) AS fn,
        count(*) FILTER (prediction = 0 AND received_relief = 0) AS tn
    FROM {{label_predictions}}
    GROUP BY model_version
), fractions AS (
    SELECT *, unnest([1, 2, 3, 4]) AS place, 20000 * unnest([tp + tn, tp, tp, 2 * tp]) AS a,
        greatest(unnest([tp + fp + fn + tn, tp + fp, tp + fn, 2 * tp + fp + fn]), 1) AS b
    FROM counts
), rounded AS (
    SELECT * EXCLUDE (place, a, b),
        list(((a + b) // (2 * b) - (a % (4 * b) = b)::INT) / 1e4 ORDER BY place) AS rates
    FROM fractions
    GROUP BY ALL
)
SELECT * EXCLUDE (rates), rates[1] AS accuracy, rates[2] AS "precision", rates[3] AS recall,
    rates[4] AS f1
FROM rounded
