SELECT complaint_id,
    max(value) FILTER (column_name = 'product') AS product,
    max(value) FILTER (column_name = 'sub_product') AS sub_product,
    max(value) FILTER (column_name = 'issue') AS issue,
    max(value) FILTER (column_name = 'sub_issue') AS sub_issue,
    max(value) FILTER (column_name = 'company') AS company,
    max(value) FILTER (column_name = 'state') AS state,
    max(value) FILTER (column_name = 'submitted_via') AS submitted_via,
    max(value) FILTER (column_name = 'tags') AS tags,
    (count(*) FILTER (was_filled))::INTEGER AS filled
FROM {{filled_values}}
GROUP BY complaint_id
