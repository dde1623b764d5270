SELECT company, complaints, timely_pct AS timely_response_pct,
    avg_days_to_route AS average_days_to_route
FROM {{company_response_scorecard}}
