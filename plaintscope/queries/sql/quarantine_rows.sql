WITH checked AS (
    SELECT *, CASE
        WHEN complaint_id IS NULL THEN 'bad_id'
        WHEN date_received IS NULL THEN 'bad_date'
        WHEN product IS NULL THEN 'no_product'
        WHEN company IS NULL THEN 'no_company'
    END AS defect
    FROM {{parsed_feed}}
), judged AS (
    SELECT *, min(feed_row) OVER (PARTITION BY complaint_id, defect) AS first_row FROM checked
)
SELECT feed_row, source_file, complaint_id,
    coalesce(defect, if(feed_row > first_row, 'duplicate', 'before_start')) AS reason,
    CASE WHEN defect IS NULL AND feed_row > first_row THEN first_row END AS first_feed_row
FROM judged
WHERE defect IS NOT NULL OR feed_row > first_row OR date_received < DATE '2024-01-01'
