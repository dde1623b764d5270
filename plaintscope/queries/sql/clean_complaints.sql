WITH first_copies AS (
    SELECT * FROM {{parsed_feed}}
    WHERE COLUMNS(['complaint_id', 'date_received', 'product', 'company']) IS NOT NULL
    QUALIFY feed_row = min(feed_row) OVER (PARTITION BY complaint_id)
), trimmed AS (
    SELECT complaint_id, date_received, company_public_response, zip_code, consumer_consent,
        date_sent_to_company, consumer_disputed,
        regexp_replace(
            COLUMNS(['product', 'sub_product', 'issue', 'sub_issue', 'narrative', 'company',
                'state', 'tags', 'submitted_via', 'company_response', 'timely_response']),
            '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
    FROM first_copies
)
SELECT complaint_id, date_received, product, sub_product, issue, sub_issue, narrative,
    company_public_response, company, state, zip_code, tags, consumer_consent, submitted_via,
    date_sent_to_company, company_response, timely_response, consumer_disputed,
    strftime(date_received, '%Y-%m') AS year_month,
    (date_sent_to_company - date_received)::INTEGER AS response_days,
    (lower(timely_response) IS NOT DISTINCT FROM 'yes')::TINYINT AS is_timely,
    (narrative IS NOT NULL)::TINYINT AS has_narrative,
    len(regexp_extract_all(coalesce(narrative, ''), '[^\pZ\t-\r\x1c-\x1f\x85]+'))::INTEGER
        AS narrative_word_count
FROM trimmed
