SELECT count(*) AS complaints, count(DISTINCT company) AS companies,
    count(DISTINCT product) AS products,
    (20000 * sum(is_timely) + count(*)) // (2 * count(*)) / 1e2 AS timely_pct,
    (20000 * sum(has_narrative) + count(*)) // (2 * count(*)) / 1e2 AS narrative_pct,
    min(date_received) AS min_date, max(date_received) AS max_date
FROM {{derived_complaints}}
