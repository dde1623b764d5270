WITH steps AS (
    SELECT *, lead(company_response) OVER (PARTITION BY complaint_id ORDER BY spell) AS to_response
    FROM {{response_history}}
)
SELECT company_response AS from_response, to_response, count(*) AS transitions,
    avg(epoch_us(valid_to) - epoch_us(valid_from)) / 3600e6 AS mean_hours
FROM steps
WHERE valid_to IS NOT NULL
GROUP BY ALL
