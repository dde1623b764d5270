SELECT complaint_id, date_received, latest - 89 AS recent_start, latest - 179 AS prior_start,
    latest - 90 AS prior_end
FROM (SELECT *, max(date_received) OVER () AS latest FROM complaints)
