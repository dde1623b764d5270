SELECT view_id, year_month, count(*) AS complaints FROM {{filter_view}} GROUP BY ALL
