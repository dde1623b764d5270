SELECT complaint_id,
    coalesce(list(feature ORDER BY list_position(
        ['product', 'sub_product', 'issue', 'sub_issue', 'company', 'state', 'submitted_via',
            'tags'],
        column_name
    )) FILTER (feature IS NOT NULL), []) AS features,
    count(feature)::INTEGER AS active
FROM {{filled_values}} LEFT JOIN {{category_vocabulary}} USING (column_name, value)
GROUP BY complaint_id
