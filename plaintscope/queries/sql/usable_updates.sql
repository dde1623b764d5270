-- Each update once, if it has all required fields.
SELECT DISTINCT * FROM complaint_updates
WHERE COLUMNS(['complaint_id', 'date_received', 'product', 'company']) IS NOT NULL
