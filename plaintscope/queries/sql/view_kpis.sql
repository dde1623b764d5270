WITH totals AS (
    SELECT view_id, count(complaint_id) AS n, count(DISTINCT company) AS companies,
        2000 * sum(is_timely) AS timely, count(DISTINCT product) AS product_count
    FROM dashboard_views LEFT JOIN {{filter_view}} USING (view_id)
    GROUP BY view_id
)
SELECT view_id, n AS complaints, companies,
    ((timely + n) // (2 * n) - (timely % (4 * n) = n)::INT) / 1e1 AS timely_pct,
    product_count AS products
FROM totals
