WITH complaints AS {{winning_updates}}
SELECT * FROM {{monthly_product_trends}}
