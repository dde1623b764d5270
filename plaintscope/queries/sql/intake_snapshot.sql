WITH versions AS (
    SELECT complaint_id, place, received_relief,
        place = max(place) OVER (PARTITION BY complaint_id) AS is_last,
        CASE WHEN COLUMNS('^(sub|product|issue|company$|state|tags)') NOT IN {{missing_markers}}
            THEN COLUMNS('^(sub|product|issue|company$|state|tags)')
        END
    FROM {{complaint_versions}}
)
SELECT complaint_id, f.product, f.sub_product, f.issue, f.sub_issue, f.company, f.state,
    f.submitted_via, f.tags, l.received_relief,
    concat_ws(',',
        CASE WHEN f.company IS DISTINCT FROM l.company THEN 'company' END,
        CASE WHEN f.issue IS DISTINCT FROM l.issue THEN 'issue' END,
        CASE WHEN f.product IS DISTINCT FROM l.product THEN 'product' END,
        CASE WHEN f.state IS DISTINCT FROM l.state THEN 'state' END,
        CASE WHEN f.sub_issue IS DISTINCT FROM l.sub_issue THEN 'sub_issue' END,
        CASE WHEN f.sub_product IS DISTINCT FROM l.sub_product THEN 'sub_product' END,
        CASE WHEN f.submitted_via IS DISTINCT FROM l.submitted_via THEN 'submitted_via' END,
        CASE WHEN f.tags IS DISTINCT FROM l.tags THEN 'tags' END
    ) AS changed_features,
    valid_from AS outcome_at
FROM versions f
JOIN versions l USING (complaint_id)
JOIN {{response_history}} USING (complaint_id)
WHERE f.place = 1 AND l.is_last AND l.received_relief IS NOT NULL AND valid_to IS NULL
