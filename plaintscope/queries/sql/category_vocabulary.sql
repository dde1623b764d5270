SELECT column_name, value, count(*) AS row_count, row_count < 20 AS infrequent,
    column_name || '_' || if(row_count < 20, 'infrequent', value) AS feature
FROM {{filled_values}} SEMI JOIN {{label_outcomes}} USING (complaint_id)
WHERE value IS NOT NULL
GROUP BY column_name, value
