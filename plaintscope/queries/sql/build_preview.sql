WITH newest AS (
    SELECT * FROM {{binary_metrics}} JOIN {{roc_auc}} USING (model_version)
    ORDER BY model_version DESC
    LIMIT 1
)
SELECT 'monthly' AS panel, row_number() OVER (ORDER BY year_month)::INTEGER AS position,
    year_month AS label, count(*)::DOUBLE AS value
FROM {{derived_complaints}}
GROUP BY year_month
UNION ALL
SELECT 'products', * FROM {{leading_products}}
UNION ALL
SELECT 'risks', * FROM {{leading_risks}}
UNION ALL
SELECT 'model', unnest([1, 2, 3, 4, 5]),
    unnest(['Accuracy', 'Precision', 'Recall', 'F1', 'ROC AUC']),
    unnest([accuracy, "precision", recall, f1, roc_auc])
FROM newest
