-- Every product-issue pair with 25 recent complaints or more, with its measures.
WITH tallies AS (
    SELECT product, issue, count(*) FILTER (age < 90) AS r, count(*) FILTER (age // 90 = 1) AS p,
        count(*) FILTER (age < 90 AND is_timely = 0) AS u, max(r) OVER () AS m
    FROM {{aged_complaints}}
    GROUP BY product, issue
)
SELECT * FROM {{risk_measures}} WHERE risk_score IS NOT NULL
