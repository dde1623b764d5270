WITH quarterly AS (
    SELECT company, product, date_trunc('quarter', date_received)::DATE AS quarter_start,
        count(*) AS n
    FROM complaints
    GROUP BY ALL
)
SELECT q.company, q.product, quarter_start, n AS complaints, as_of_date, accounts,
    100000 * n / accounts AS per_100k_accounts
FROM quarterly q LEFT JOIN company_exposure e
    ON e.company = q.company AND e.product = q.product AND accounts > 0
    AND as_of_date < quarter_start + INTERVAL 3 MONTHS
QUALIFY row_number() OVER (
    PARTITION BY q.company, q.product, quarter_start ORDER BY as_of_date DESC, filing_id DESC
) = 1
