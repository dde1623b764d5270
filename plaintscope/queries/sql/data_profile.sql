WITH ids AS {{received_since}}, drawn AS (
    SELECT * FROM ids JOIN {{sample_keys}} USING (complaint_id) ORDER BY sample_key LIMIT 250000
), totals AS (
    SELECT count(*) AS sample_rows, nullif(count(*), 0) AS n,
        min(date_received) AS min_date, max(date_received) AS max_date,
        count(DISTINCT product) AS unique_products, count(DISTINCT company) AS unique_companies,
        20000 * sum(has_narrative) AS told, 20000 * sum(is_timely) AS timely
    FROM drawn
)
SELECT DATE '2024-01-01' AS start_date_filter,
    (SELECT count(*) FROM complaint_feed) AS rows_scanned,
    (SELECT count(*) FROM ids) AS eligible_rows,
    sample_rows, min_date, max_date, unique_products, unique_companies,
    ((told + n) // (2 * n) - (told % (4 * n) = n)::INT) / 1e4 AS narrative_share,
    ((timely + n) // (2 * n) - (timely % (4 * n) = n)::INT) / 1e4 AS timely_response_share
FROM totals
