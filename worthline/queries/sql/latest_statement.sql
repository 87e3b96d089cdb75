-- uses: current_statements
SELECT table_name, ticker, fiscal_year, period, statement_date,
    coalesce(revenue, total_assets, free_cash_flow) AS amount, reported_currency, fmp_fetch_date
FROM current_statements
QUALIFY row_number() OVER (
    PARTITION BY table_name, ticker ORDER BY statement_date DESC NULLS LAST, fiscal_year DESC,
        period) = 1
