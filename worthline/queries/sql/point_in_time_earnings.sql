-- uses: daily_prices, accepted_statements
SELECT p.*, fiscal_year, eps, fmp_fetch_date AS eps_fetch_date,
    if(eps > 0, price / eps, NULL) AS pe_ratio
FROM daily_prices p
LEFT JOIN (FROM accepted_statements WHERE table_name = 'income_statement' AND period = 'FY') s
    ON s.ticker = p.ticker AND fmp_fetch_date <= price_date
QUALIFY row_number() OVER (PARTITION BY p.ticker, price_date ORDER BY fiscal_year DESC,
    preference) = 1
