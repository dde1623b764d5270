SELECT product, issue, n AS complaints
FROM (SELECT product, issue, count(*) AS n FROM complaints GROUP BY ALL)
QUALIFY dense_rank() OVER (PARTITION BY product ORDER BY n DESC) <= 5
