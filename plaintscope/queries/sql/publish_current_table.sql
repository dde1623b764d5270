WITH readers AS (
    SELECT unnest(['files', 'sql', 'selection', 'report']) AS reader, *,
        strftime(date_received, '%Y-%m') AS year_month
    FROM {{upsert_updates}}
)
SELECT reader, year_month, count(*) AS complaints,
    CASE WHEN reader IN ('files', 'sql') THEN count(*) FILTER (lower(timely_response) = 'yes') END
        AS timely,
    CASE WHEN reader IN ('files', 'sql') THEN count(*) FILTER (company_response = 'Awaiting reply') END
        AS awaiting
FROM readers
WHERE reader != 'selection'
    OR product IN ('Revolving card account', 'Stored-value card')
    AND date_received BETWEEN '2025-11-17' AND '2026-08-11'
GROUP BY reader, year_month
