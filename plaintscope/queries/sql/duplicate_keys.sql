WITH raw AS (
    SELECT feed_row, [*COLUMNS(* EXCLUDE (feed_row, source_file, complaint_id))] AS fields
    FROM complaint_feed
)
SELECT complaint_id, count(*) AS copies, count(DISTINCT source_file) AS files,
    count(DISTINCT fields) AS variants, min(feed_row) AS first_feed_row,
    max(feed_row) AS last_feed_row
FROM {{parsed_feed}} JOIN raw USING (feed_row)
WHERE complaint_id IS NOT NULL
GROUP BY complaint_id
HAVING copies > 1
