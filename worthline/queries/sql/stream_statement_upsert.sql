-- uses: current_statements
SELECT ticker, fiscal_year, period, statement_date, operating_cash_flow, capital_expenditure,
    free_cash_flow, cashflow_net_income AS net_income, reported_currency, fmp_fetch_date, load_ts
FROM current_statements
WHERE table_name = 'cashflow'
