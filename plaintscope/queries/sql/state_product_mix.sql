FROM complaints
SELECT state, product, count(state) AS complaints
GROUP BY ALL
HAVING count(state) > 0
