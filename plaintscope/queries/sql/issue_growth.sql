SELECT * EXCLUDE (untimely_pct, risk_score) FROM {{scored_pairs}}
