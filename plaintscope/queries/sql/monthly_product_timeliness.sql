SELECT year_month, product, count(*) AS complaints,
    (20000 * sum(is_timely) + count(*)) // (2 * count(*)) / 1e2 AS timely_response_pct
FROM {{derived_complaints}}
GROUP BY ALL
