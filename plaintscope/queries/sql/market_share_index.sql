WITH filings AS (
    SELECT DISTINCT ON (company, product) company, product, accounts
    FROM company_exposure
    WHERE accounts > 0 AND as_of_date <= (SELECT max(date_received) FROM complaints)
    ORDER BY as_of_date DESC, filing_id DESC
), books AS (
    SELECT product, company, accounts, count(*) FILTER (age < 90) AS recent_90d
    FROM filings LEFT JOIN {{aged_complaints}} USING (company, product)
    GROUP BY ALL
)
SELECT *, accounts / sum(accounts) OVER market AS market_share,
    recent_90d / nullif(sum(recent_90d) OVER market, 0) AS complaint_share,
    complaint_share / market_share AS share_index
FROM books
WINDOW market AS (PARTITION BY product)
