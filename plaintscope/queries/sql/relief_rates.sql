SELECT column_name, value, count(*) AS closed, sum(received_relief)::BIGINT AS relief,
    count(*) FILTER (company_response = 'Closed with monetary relief') AS monetary,
    avg(received_relief) AS relief_rate,
    avg(received_relief) / (SELECT nullif(avg(received_relief), 0) FROM {{label_outcomes}}) AS lift
FROM {{training_values}} JOIN complaints USING (complaint_id)
GROUP BY column_name, value
HAVING closed >= 20
