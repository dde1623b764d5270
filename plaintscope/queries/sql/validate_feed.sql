WITH checks AS (
    SELECT source_file,
        complaint_id IS NULL AS bad_id,
        date_received IS NULL AS bad_date,
        product IS NULL AS no_product,
        company IS NULL AS no_company,
        regexp_full_match(product, '[\pZ\t-\r\x1c-\x1f\x85]+')
            OR regexp_full_match(company, '[\pZ\t-\r\x1c-\x1f\x85]+') AS blank_required,
        has_sent_date AND date_sent_to_company IS NULL AS bad_sent_date,
        date_sent_to_company < date_received AS sent_before_received,
        regexp_extract_all(lower(coalesce(timely_response, '')), '[^\pZ\t-\r\x1c-\x1f\x85]+')
            NOT IN (['yes'], ['no']) AS bad_timely,
        complaint_id IS NOT NULL
            AND feed_row > min(feed_row) OVER (PARTITION BY complaint_id) AS repeated_id
    FROM {{parsed_feed}}
)
SELECT source_file, rule, count(*) AS row_count, count(*) FILTER (failed) AS failures,
    failures / row_count AS failure_rate
FROM checks UNPIVOT INCLUDE NULLS (failed FOR rule IN (COLUMNS(* EXCLUDE source_file)))
GROUP BY source_file, rule
