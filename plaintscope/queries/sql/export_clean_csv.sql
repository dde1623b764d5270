SELECT complaint_id, date_received, product, sub_product, issue, sub_issue, narrative,
    company_public_response, company, state, zip_code, tags, consumer_consent, submitted_via,
    date_sent_to_company, company_response, timely_response, consumer_disputed,
    year_month, response_days, is_timely, has_narrative, narrative_word_count
FROM {{cleared_complaints}}
