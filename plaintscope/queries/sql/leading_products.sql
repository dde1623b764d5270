WITH leaders AS (
    SELECT product, count(*) AS n FROM complaints GROUP BY ALL ORDER BY n DESC, product LIMIT 7
)
SELECT row_number() OVER (ORDER BY n, product DESC)::INTEGER AS position,
    product
        .replace('Consumer file keeping or other personal record services', 'Consumer file keeping')
        .replace('Credit reporting or other personal consumer reports', 'Credit reporting')
        AS label,
    n::DOUBLE AS value
FROM leaders
