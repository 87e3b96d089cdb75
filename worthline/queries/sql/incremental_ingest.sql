-- uses: bronze_profile, bronze_income, bronze_balance, bronze_cashflow
SELECT response_id, 1 AS record_pos, 'company_profile' AS table_name, ticker, fmp_fetch_date,
    market_cap AS amount
FROM bronze_profile
UNION ALL SELECT response_id, record_pos, 'income_statement', ticker, fmp_fetch_date, revenue
FROM bronze_income
UNION ALL SELECT response_id, record_pos, 'balance_sheet', ticker, fmp_fetch_date, total_assets
FROM bronze_balance
UNION ALL SELECT response_id, record_pos, 'cashflow', ticker, fmp_fetch_date, free_cash_flow
FROM bronze_cashflow
