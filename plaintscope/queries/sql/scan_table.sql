SELECT complaint_id, date_received, year_month, product, issue, company, state, submitted_via,
    is_timely, has_narrative
FROM {{derived_complaints}}
