WITH latest AS (
    SELECT DISTINCT ON (model_version, complaint_id) *
    FROM prediction_log
    WHERE probability BETWEEN 0 AND 1
    ORDER BY scored_at DESC, prediction_id DESC
)
SELECT model_version, complaint_id, date_received, probability,
    (probability > 0.5)::TINYINT AS prediction, received_relief
FROM latest JOIN complaints USING (complaint_id) JOIN {{label_outcomes}} USING (complaint_id)
