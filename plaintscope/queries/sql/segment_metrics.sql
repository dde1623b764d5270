WITH segments AS (
    SELECT model_version, probability, prediction AS said, received_relief AS truth,
        unnest(['product', 'submitted_via', 'tags']) AS field,
        unnest([product, submitted_via, tags]) AS value
    FROM {{label_predictions}} JOIN complaints USING (complaint_id)
), ranked AS (
    SELECT *, rank() OVER w + count(*) OVER w AS twice_rank
    FROM segments
    WINDOW w AS (PARTITION BY model_version, field, value ORDER BY probability)
), counts AS (
    SELECT model_version, field, value, count(*) AS n, sum(truth) AS pos, sum(said) AS flagged,
        sum(said * truth) AS tp, count(*) FILTER (said = truth) AS hits,
        sum(twice_rank * truth) - pos * (pos + 1) AS points
    FROM ranked
    GROUP BY model_version, field, value
), fractions AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS place, 20000 * unnest([hits, tp, tp, 2 * tp, points]) AS a,
        unnest([
            n, greatest(flagged, 1), greatest(pos, 1), greatest(flagged + pos, 1),
            nullif(2 * pos * (n - pos), 0)
        ]) AS b
    FROM counts
), rounded AS (
    SELECT model_version, field, value, n AS row_count,
        list(((a + b) // (2 * b) - (a % (4 * b) = b)::INT) / 1e4 ORDER BY place) AS rates
    FROM fractions
    GROUP BY ALL
)
SELECT * EXCLUDE (rates), rates[1] AS accuracy, rates[2] AS "precision", rates[3] AS recall,
    rates[4] AS f1, rates[5] AS roc_auc
FROM rounded
