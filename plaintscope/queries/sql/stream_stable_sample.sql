WITH complaints AS {{winning_updates}}
SELECT max_rows, complaint_id, sample_key, update_id, c.date_received, c.product, c.company,
    company_response
FROM {{stable_sample}} JOIN complaints c USING (complaint_id)
