SELECT model_version, least(floor(10 * probability), 9)::INTEGER AS band, count(*) AS row_count,
    avg(probability) AS mean_probability, avg(received_relief) AS relief_rate,
    avg((probability - received_relief) ** 2) AS brier
FROM {{label_predictions}}
GROUP BY ALL
