-- The stored complaints with their five derived columns.
SELECT *,
    strftime(date_received, '%Y-%m') AS year_month,
    (date_sent_to_company - date_received)::INTEGER AS response_days,
    (lower(timely_response) IS NOT DISTINCT FROM 'yes')::TINYINT AS is_timely,
    (narrative IS NOT NULL)::TINYINT AS has_narrative,
    len(regexp_extract_all(coalesce(narrative, ''), '[^\pZ\t-\r\x1c-\x1f\x85]+'))::INTEGER
        AS narrative_word_count
FROM complaints
