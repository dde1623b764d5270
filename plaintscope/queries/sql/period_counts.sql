SELECT product, issue, recent_start, prior_start, prior_end,
    count(*) FILTER (age // 90 = 0) AS recent_90d,
    count(*) FILTER (age // 90 = 1) AS prior_90d,
    avg(1 - is_timely) FILTER (age // 90 = 0) AS recent_untimely_rate
FROM {{aged_complaints}} JOIN {{with_period_bounds}} USING (complaint_id)
GROUP BY ALL
