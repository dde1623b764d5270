-- Every feed row under the stored names, with markers as null and the id and dates parsed.
WITH cleared AS (
    SELECT feed_row, source_file,
        CASE WHEN COLUMNS(* EXCLUDE (feed_row, source_file)) NOT IN {{missing_markers}}
            THEN COLUMNS(* EXCLUDE (feed_row, source_file)) END
    FROM complaint_feed
), dated AS (
    SELECT * EXCLUDE (date_received, date_sent_to_company),
        date_sent_to_company IS NOT NULL AS has_sent_date,
        CASE
            WHEN regexp_matches(COLUMNS('^date_.*'), '^ *0000-|/0000 *$') THEN NULL
            WHEN regexp_full_match(COLUMNS('^date_.*'), ' *\d{4}-\d\d-\d\d([ T]\d\d?:\d\d.*)? *')
                THEN try_strptime(trim(COLUMNS('^date_.*'), ' ')[:10], '%Y-%m-%d')::DATE
            WHEN regexp_full_match(COLUMNS('^date_.*'), ' *\d\d/\d\d/\d{4} *')
                THEN try_strptime(trim(COLUMNS('^date_.*'), ' '), '%m/%d/%Y')::DATE
        END,
        CASE WHEN regexp_full_match(complaint_id, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(complaint_id, ' ') AS DECIMAL(38, 18)) END AS number
    FROM cleared
)
SELECT feed_row, source_file, has_sent_date,
    CASE WHEN number = floor(number) THEN try_cast(number AS BIGINT) END AS complaint_id,
    date_received, product, sub_product, issue, sub_issue,
    consumer_complaint_narrative AS narrative, company_public_response, company, state, zip_code,
    tags, consumer_consent_provided AS consumer_consent, submitted_via, date_sent_to_company,
    company_response_to_consumer AS company_response, timely_response, consumer_disputed
FROM dated
