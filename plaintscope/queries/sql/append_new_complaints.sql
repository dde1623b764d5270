SELECT complaint_id, date_received, product, company, company_response, 'stored' AS origin
FROM complaints
UNION ALL
SELECT complaint_id, date_received, product, company, company_response, 'inserted'
FROM {{received_since}} ANTI JOIN complaints USING (complaint_id)
