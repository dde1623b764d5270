SELECT complaint_id, product, sub_product, issue, sub_issue, company, state, submitted_via, tags,
    CASE company_response
        WHEN 'Closed with explanation' THEN 0
        WHEN 'Closed with non-monetary relief' THEN 1
        WHEN 'Closed with monetary relief' THEN 1
    END::TINYINT AS received_relief
FROM {{cleared_complaints}}
WHERE received_relief IS NOT NULL
