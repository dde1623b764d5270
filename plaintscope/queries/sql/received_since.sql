SELECT * FROM {{clean_complaints}} WHERE date_received >= DATE '2024-01-01'
