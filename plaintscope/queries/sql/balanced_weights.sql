SELECT complaint_id, received_relief,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY received_relief)) AS weight
FROM {{label_outcomes}}
