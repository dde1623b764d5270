WITH sides AS (
    SELECT 'removed' AS if_alone, * FROM complaints
    UNION ALL BY NAME
    SELECT 'added' AS if_alone,
        * EXCLUDE (year_month, response_days, is_timely, has_narrative, narrative_word_count)
    FROM {{received_since}}
), texts AS (
    SELECT complaint_id, COLUMNS(* EXCLUDE complaint_id)::VARCHAR FROM sides
), compared AS (
    SELECT complaint_id, field, if(count(*) = 1, min(if_alone), 'changed') AS status
    FROM texts
        UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (complaint_id, if_alone))))
    GROUP BY complaint_id, field
    HAVING count(DISTINCT [value]) = count(*)
)
SELECT complaint_id, status,
    string_agg(field, ',' ORDER BY field) FILTER (status = 'changed') AS changed_fields
FROM compared
GROUP BY complaint_id, status
