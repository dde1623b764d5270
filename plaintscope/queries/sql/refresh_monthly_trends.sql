WITH merged AS {{upsert_updates}}, winners AS {{winning_updates}},
saved AS {{monthly_product_trends}}, touched AS (
    SELECT date_received FROM winners
    UNION SELECT date_received FROM complaints SEMI JOIN winners USING (complaint_id)
), fresh AS (
    WITH complaints AS (FROM merged) SELECT * FROM {{monthly_product_trends}}
)
SELECT fresh.*, coalesce(saved.complaints, 0) AS previous_complaints,
    year_month IN (SELECT strftime(date_received, '%Y-%m') FROM touched) AS refreshed
FROM fresh LEFT JOIN saved USING (year_month, product)
