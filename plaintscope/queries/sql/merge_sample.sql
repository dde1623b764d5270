WITH ids AS (
    SELECT max_rows, complaint_id, 'existing' AS origin, c.date_received, c.company,
        company_response
    FROM {{stable_sample}} JOIN complaints c USING (complaint_id)
    UNION ALL
    SELECT unnest([250000, 1000]), complaint_id, 'batch', date_received, company, company_response
    FROM {{received_since}}
), hashes AS {{sample_keys}}
SELECT max_rows, complaint_id, origin, sample_key, date_received, company, company_response
FROM ids JOIN hashes USING (complaint_id)
QUALIFY row_number() OVER (PARTITION BY max_rows ORDER BY sample_key, origin DESC) <= max_rows
