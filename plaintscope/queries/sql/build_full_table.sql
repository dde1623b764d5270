SELECT year_month, count(*) AS complaints, count(DISTINCT company) AS companies,
    sum(is_timely)::BIGINT AS timely, sum(has_narrative)::BIGINT AS narratives,
    sum(narrative_word_count)::BIGINT AS words,
    min(complaint_id) AS min_id, max(complaint_id) AS max_id
FROM {{received_since}}
GROUP BY year_month
