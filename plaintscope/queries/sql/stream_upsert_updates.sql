SELECT *,
    if(complaint_id IN (SELECT complaint_id FROM complaints), 'replaced', 'inserted') AS change
FROM {{winning_updates}}
