WITH spans AS (
    SELECT product, date_received AS came,
        if(date_sent_to_company < date_received, date_received, date_sent_to_company) AS went,
        count(*) AS n
    FROM complaints
    GROUP BY ALL
), calendar AS (
    SELECT product, unnest(generate_series(
        (SELECT min(came) FROM spans), (SELECT max(came) FROM spans), INTERVAL 1 DAY
    ))::DATE AS day
    FROM (SELECT DISTINCT product FROM spans)
)
SELECT product, day,
    sum(if(came = day, n, 0))::BIGINT AS received,
    sum(if(went = day, n, 0))::BIGINT AS forwarded,
    sum(if(came <= day AND (went IS NULL OR went > day), n, 0))::BIGINT AS backlog
FROM calendar JOIN spans USING (product)
GROUP BY ALL
