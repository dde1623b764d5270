WITH watch AS (
    SELECT min(revised_at AT TIME ZONE 'UTC')::DATE AS s, max(revised_at AT TIME ZONE 'UTC')::DATE AS e
    FROM complaint_updates
), lives AS (
    SELECT arg_min(product, place) AS product, arg_min(date_received, place) AS received,
        (min(revised_at AT TIME ZONE 'UTC') FILTER (received_relief IS NOT NULL))::DATE AS closed_on
    FROM {{complaint_versions}}
    GROUP BY complaint_id
    HAVING NOT bool_or(update_id IS NULL AND received_relief IS NOT NULL)
), spans AS (
    SELECT product, closed_on, greatest(0, s - received) AS entry,
        greatest(entry, coalesce(closed_on, e) - received) AS exit
    FROM lives, watch
    WHERE e IS NOT NULL
), steps AS (
    SELECT product, days::INTEGER AS days, count(*) AS at_risk,
        count(*) FILTER (exit = days AND closed_on IS NOT NULL) AS closed,
        count(*) FILTER (exit = days AND closed_on IS NULL) AS censored
    FROM (SELECT DISTINCT product, exit AS days FROM spans) JOIN spans USING (product)
    WHERE days BETWEEN entry AND exit
    GROUP BY ALL
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY product ORDER BY days) AS open_share
FROM steps
