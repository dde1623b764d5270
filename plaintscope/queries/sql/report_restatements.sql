-- The whole table as known on each delivery day and on the day before, compared.
WITH views AS (
    SELECT DISTINCT delivery_date AS day, unnest([0, 1]) AS days_back FROM complaint_updates
), known AS (
    SELECT day, days_back, strftime(date_received, '%Y-%m') AS year_month, product,
        (lower(timely_response) IS DISTINCT FROM 'yes')::INT AS late,
        coalesce(received_relief, 0) AS helped, 1 - 2 * days_back AS sign
    FROM views JOIN {{complaint_versions}} ON coalesce(delivery_date <= day - days_back, true)
    QUALIFY place = max(place) OVER (PARTITION BY day, days_back, complaint_id)
)
SELECT day AS delivery_date, year_month, product,
    sum(1 - days_back)::BIGINT AS complaints,
    sum((1 - days_back) * late)::BIGINT AS untimely,
    sum((1 - days_back) * helped)::BIGINT AS relief,
    sum(sign)::BIGINT AS complaints_change,
    sum(sign * late)::BIGINT AS untimely_change,
    sum(sign * helped)::BIGINT AS relief_change
FROM known
GROUP BY ALL
HAVING complaints_change != 0 OR untimely_change != 0 OR relief_change != 0
