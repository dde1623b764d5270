-- The stored complaints with their age in days, counted back from the latest date of receipt.
SELECT *, max(date_received) OVER () - date_received AS age FROM {{derived_complaints}}
