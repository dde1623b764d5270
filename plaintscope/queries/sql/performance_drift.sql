WITH dated AS (
    SELECT *, strftime(date_received, '%Y-%m') AS year_month FROM {{label_predictions}}
), ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM dated
    WINDOW w AS (PARTITION BY model_version, year_month ORDER BY probability)
), months AS (
    SELECT model_version, year_month, count(*) AS row_count, avg(received_relief) AS relief_rate,
        avg(probability) AS mean_probability, avg((prediction = received_relief)::INT) AS accuracy,
        (avg(mid_rank) FILTER (received_relief = 1) - (sum(received_relief) + 1) / 2)
            / nullif(sum(1 - received_relief), 0) AS roc_auc
    FROM ranked
    GROUP BY ALL
)
SELECT *, arg_min(roc_auc, year_month) OVER (PARTITION BY model_version) AS baseline_auc FROM months
