-- One row per labelled complaint and feature.
SELECT * FROM {{label_outcomes}} UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (COLUMNS(* EXCLUDE (complaint_id, received_relief)))
)
