WITH counts AS (
    SELECT c.year_month, c.product, count(received_relief) AS closed,
        count(*) FILTER (company_response = 'Awaiting reply') AS still_open,
        count(*) FILTER (received_relief = 1) AS relief, nullif(closed + still_open, 0) AS cases
    FROM {{derived_complaints}} c LEFT JOIN {{label_outcomes}} USING (complaint_id)
    GROUP BY c.year_month, c.product
)
SELECT year_month, product, closed, still_open,
    (20000 * relief + closed) // (2 * nullif(closed, 0)) / 1e2 AS relief_pct,
    (20000 * relief + cases) // (2 * cases) / 1e2 AS lowest_relief_pct,
    (20000 * (relief + still_open) + cases) // (2 * cases) / 1e2 AS highest_relief_pct
FROM counts
