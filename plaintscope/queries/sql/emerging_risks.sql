SELECT * FROM {{scored_pairs}} ORDER BY risk_score DESC, product, issue NULLS FIRST LIMIT 25
