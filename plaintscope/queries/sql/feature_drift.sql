WITH counts AS (
    SELECT column_name, value, count(*) FILTER (age < 90) AS r, count(*) FILTER (age >= 90) AS b
    FROM {{aged_complaints}} UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        product, sub_product, issue, sub_issue, company, state, submitted_via, tags
    ))
    GROUP BY ALL
), shares AS (
    SELECT *, (r + 1) / sum(r + 1) OVER w AS p, (b + 1) / sum(b + 1) OVER w AS q
    FROM counts
    WINDOW w AS (PARTITION BY column_name)
), names AS (
    SELECT unnest(['product', 'sub_product', 'issue', 'sub_issue', 'company', 'state',
        'submitted_via', 'tags']) AS column_name
)
SELECT column_name, coalesce(sum(b), 0)::BIGINT AS baseline_rows,
    coalesce(sum(r), 0)::BIGINT AS recent_rows, count(p) AS categories,
    sum(if(b = 0, r, 0))::BIGINT AS unseen_rows,
    CASE WHEN sum(b) > 0 AND sum(r) > 0 THEN sum((p - q) * ln(p / q)) END AS psi
FROM names LEFT JOIN shares USING (column_name)
GROUP BY column_name
