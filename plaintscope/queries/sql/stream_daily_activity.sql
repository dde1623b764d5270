WITH versions AS (
    SELECT DISTINCT *, (revised_at AT TIME ZONE 'UTC')::DATE AS revised_day FROM complaint_updates
)
SELECT revised_day, product, count(*) AS updates, count(DISTINCT complaint_id) AS complaints,
    count(*) FILTER (update_id NOT IN (SELECT update_id FROM {{usable_updates}})) AS unusable,
    count(*) FILTER (delivery_date - revised_day > 1) AS late,
    max(delivery_date - revised_day)::INTEGER AS max_lag_days
FROM versions
GROUP BY revised_day, product
