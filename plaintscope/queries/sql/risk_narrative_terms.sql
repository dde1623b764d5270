WITH worded AS (
    SELECT product, issue, list_distinct(regexp_extract_all(lower(narrative), '\pL+')) AS terms
    FROM {{aged_complaints}}
    WHERE age < 90 AND len(terms) > 0
), sides AS (
    SELECT risk.product, risk.issue, terms,
        w.product = risk.product AND w.issue IS NOT DISTINCT FROM risk.issue AS is_own,
        count(*) FILTER (is_own) OVER pair AS own, count(*) FILTER (NOT is_own) OVER pair AS others
    FROM {{emerging_risks}} risk, worded w
    WINDOW pair AS (PARTITION BY risk.product, risk.issue)
), counts AS (
    SELECT product, issue, term, own, others,
        count(*) FILTER (is_own) AS a, count(*) FILTER (NOT is_own) AS b
    FROM (SELECT *, unnest(terms) AS term FROM sides)
    GROUP BY ALL
)
SELECT product, issue,
    row_number() OVER (PARTITION BY product, issue ORDER BY (a + 1) / (b + 1) DESC, term)::INTEGER
        AS position,
    term, a AS narratives, b AS other_narratives, own AS pair_narratives,
    ((a + 1) / (own + 2)) / ((b + 1) / (others + 2)) AS lift
FROM counts
WHERE a >= 5
QUALIFY position <= 10
