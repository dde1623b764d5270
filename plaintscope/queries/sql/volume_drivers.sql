SELECT grouping(product, issue, company, state)::INTEGER AS grain, product, issue, company, state,
    count(*) AS complaints, count(*) FILTER (is_timely = 0) AS untimely,
    count(*) / (SELECT count(*) FROM complaints) AS share
FROM {{derived_complaints}}
GROUP BY CUBE (product, issue, company, state)
HAVING count(*) >= 25
