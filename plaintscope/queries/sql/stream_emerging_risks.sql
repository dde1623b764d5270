WITH merged AS {{upsert_updates}}
SELECT * FROM (WITH complaints AS (FROM merged) SELECT * FROM {{emerging_risks}})
