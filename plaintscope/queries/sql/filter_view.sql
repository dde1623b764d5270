SELECT view_id, c.*
FROM dashboard_views JOIN {{scan_table}} c
    ON (coalesce(len(products), 0) = 0 OR list_contains(products, product))
    AND (coalesce(len(states), 0) = 0 OR (state IS NOT NULL AND list_contains(states, state)))
    AND (date_from IS NULL OR date_to IS NULL OR date_received BETWEEN date_from AND date_to)
