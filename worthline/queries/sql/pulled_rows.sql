-- The rows that the raw responses give to the five data tables.
-- uses: bronze_profile, bronze_income, bronze_balance, bronze_cashflow, bronze_ratios
SELECT 'company_profile' AS table_name, ticker, fmp_fetch_date, to_json(t) AS document
FROM bronze_profile t
UNION ALL SELECT 'income_statement', ticker, fmp_fetch_date, to_json(t) FROM bronze_income t
UNION ALL SELECT 'balance_sheet', ticker, fmp_fetch_date, to_json(t) FROM bronze_balance t
UNION ALL SELECT 'cashflow', ticker, fmp_fetch_date, to_json(t) FROM bronze_cashflow t
UNION ALL SELECT 'ratios_ttm', ticker, fmp_fetch_date, to_json(t) FROM bronze_ratios t
