SELECT view_id, 'kpis' AS panel, NULL::VARCHAR AS label, complaints, timely_pct, companies, products
FROM {{view_kpis}}
UNION ALL
SELECT view_id, 'trend', year_month, complaints, NULL, NULL, NULL FROM {{monthly_volume}}
UNION ALL
SELECT view_id, field, value, complaints, NULL, NULL, NULL FROM {{top_values}}
UNION ALL
SELECT view_id, 'company', company, complaints, timely_pct, NULL, NULL FROM {{top_companies}}
