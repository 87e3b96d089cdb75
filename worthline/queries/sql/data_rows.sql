-- The five data tables on top of each other.
SELECT 'company_profile' AS table_name, * FROM company_profile
UNION ALL BY NAME SELECT 'income_statement' AS table_name, * FROM income_statement
UNION ALL BY NAME SELECT 'balance_sheet' AS table_name, * FROM balance_sheet
UNION ALL BY NAME SELECT 'cashflow' AS table_name, * FROM cashflow
UNION ALL BY NAME SELECT 'ratios_ttm' AS table_name, * FROM ratios_ttm
