SELECT 'monthly_product_trends' AS report, year_month AS group_1, product AS group_2, complaints,
    untimely_pct AS measure
FROM {{monthly_product_trends}}
UNION ALL
SELECT 'company_response_scorecard', company, NULL, complaints, timely_pct
FROM {{company_response_scorecard}}
UNION ALL
SELECT 'state_product_mix', state, product, complaints, NULL FROM {{state_product_mix}}
UNION ALL
SELECT 'emerging_risks', product, issue, recent_90d, risk_score FROM {{emerging_risks}}
UNION ALL
SELECT 'overview', NULL, NULL, complaints, timely_pct FROM {{overview}}
