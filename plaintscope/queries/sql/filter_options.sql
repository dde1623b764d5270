WITH options (field, value) AS (
    SELECT 'product', product FROM complaints
    UNION SELECT 'state', state FROM complaints
    UNION SELECT 'min_date', min(date_received)::VARCHAR FROM complaints
    UNION SELECT 'max_date', max(date_received)::VARCHAR FROM complaints
)
SELECT *, row_number() OVER (PARTITION BY field ORDER BY value)::INTEGER AS position
FROM options
WHERE value IS NOT NULL
