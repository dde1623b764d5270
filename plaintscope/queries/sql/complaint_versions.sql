-- Every version of every complaint, numbered by place from its stored row on.
SELECT *,
    row_number() OVER (PARTITION BY complaint_id ORDER BY revised_at NULLS FIRST, update_id) AS place,
    CASE company_response
        WHEN 'Closed with explanation' THEN 0
        WHEN 'Closed with non-monetary relief' THEN 1
        WHEN 'Closed with monetary relief' THEN 1
    END::TINYINT AS received_relief
FROM (SELECT * FROM {{usable_updates}} UNION ALL BY NAME SELECT * FROM complaints)
