WITH month_ends AS (
    SELECT max(date_received) AS as_of_date, lag(as_of_date) OVER (ORDER BY as_of_date) AS earlier
    FROM complaints
    GROUP BY date_trunc('month', date_received)
), tallies AS (
    SELECT as_of_date, earlier, product, issue,
        count(*) FILTER (as_of_date - date_received < 90) AS r,
        count(*) FILTER (as_of_date - date_received >= 90) AS p,
        count(*) FILTER (as_of_date - date_received < 90 AND is_timely = 0) AS u,
        max(r) OVER (PARTITION BY as_of_date) AS m
    FROM month_ends JOIN {{derived_complaints}}
        ON date_received BETWEEN as_of_date - 179 AND as_of_date
    GROUP BY as_of_date, earlier, product, issue
), lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY as_of_date ORDER BY risk_score DESC, product, issue NULLS FIRST
    )::INTEGER AS position
    FROM {{risk_measures}}
    WHERE risk_score IS NOT NULL
    QUALIFY position <= 25
)
SELECT lists.* EXCLUDE (earlier), past.position AS previous_position
FROM lists LEFT JOIN lists past ON past.as_of_date = lists.earlier
    AND past.product = lists.product AND past.issue IS NOT DISTINCT FROM lists.issue
