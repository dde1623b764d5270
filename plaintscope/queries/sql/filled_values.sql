-- One row per complaint and feature, with a gap filled by the feature's training mode.
WITH modes AS (
    SELECT DISTINCT ON (column_name) column_name, value AS usual
    FROM {{training_values}}
    WHERE value IS NOT NULL
    GROUP BY column_name, value
    ORDER BY count(*) DESC, value
), given AS (
    SELECT complaint_id, column_name, value
    FROM {{cleared_complaints}} UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        product, sub_product, issue, sub_issue, company, state, submitted_via, tags
    ))
)
SELECT complaint_id, column_name,
    CASE WHEN usual IS NOT NULL THEN coalesce(value, usual) END AS value,
    value IS NULL AND usual IS NOT NULL AS was_filled
FROM given LEFT JOIN modes USING (column_name)
