WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM complaint_feed
        UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (feed_row, source_file))))
    WHERE value NOT IN {{missing_markers}}
    GROUP BY ALL
), names AS (
    SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (feed_row, source_file) FROM complaint_feed)
)
SELECT column_name,
    (SELECT count(*) FROM complaint_feed) AS row_count,
    (SELECT count(*) FROM complaint_feed) - coalesce(sum(n), 0)::BIGINT AS missing,
    count(value) AS distinct_values,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) AS top_value,
    max(n) AS top_count
FROM names LEFT JOIN counts USING (column_name)
GROUP BY column_name
