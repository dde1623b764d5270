SELECT 1 AS position, 'Rows scanned' AS label, count(*)::DOUBLE AS value FROM complaint_feed
UNION ALL
SELECT unnest([2, 3]), unnest(['Companies', 'Timely, in percent']), unnest([companies, timely_pct])
FROM {{overview}}
UNION ALL
(SELECT 4, 'ROC AUC', roc_auc FROM {{roc_auc}} ORDER BY model_version DESC LIMIT 1)
