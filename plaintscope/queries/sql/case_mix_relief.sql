WITH rated AS (
    SELECT c.company, received_relief,
        avg(received_relief) OVER (PARTITION BY c.product, c.issue) AS rate
    FROM complaints c JOIN {{label_outcomes}} USING (complaint_id)
)
SELECT company, count(*) AS closed, sum(received_relief)::BIGINT AS relief,
    fsum(rate) AS expected_relief, relief / nullif(expected_relief, 0) AS relief_index,
    (relief - expected_relief) / nullif(sqrt(fsum(rate * (1 - rate))), 0) AS z_score
FROM rated
GROUP BY company
HAVING closed >= 100
