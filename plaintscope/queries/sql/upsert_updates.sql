WITH winners AS {{winning_updates}}
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM complaints ANTI JOIN winners USING (complaint_id)
