-- The rows of all three statement tables, cleaned.
WITH stacked AS (
    SELECT 'income_statement' AS table_name, * FROM income_statement
    UNION ALL BY NAME SELECT 'balance_sheet' AS table_name, * FROM balance_sheet
    UNION ALL BY NAME SELECT 'cashflow' AS table_name, * RENAME (net_income AS cashflow_net_income)
    FROM cashflow
)
SELECT * REPLACE (
    $ticker(ticker) AS ticker, $code(period) AS period,
    $code(reported_currency) AS reported_currency,
    try_cast(regexp_extract($text(fiscal_year), '^[0-9]{4}$') AS INT) AS fiscal_year
)
FROM stacked
