WITH ids AS (FROM complaints), ranked AS (
    SELECT *, row_number() OVER (ORDER BY sample_key) AS place, unnest([250000, 1000]) AS max_rows
    FROM ids JOIN {{sample_keys}} USING (complaint_id)
)
SELECT max_rows, complaint_id, sample_key, date_received, product, company
FROM ranked
WHERE place <= max_rows
