-- uses: current_statements
WITH present AS (
    SELECT ticker, table_name, fiscal_year FROM current_statements WHERE period = 'FY'
), spans AS (
    SELECT ticker, unnest(generate_series(min(fiscal_year), max(fiscal_year)))::INT AS fiscal_year
    FROM present
    GROUP BY ticker
)
SELECT *, count(*) OVER (PARTITION BY ticker, fiscal_year) = 3 AS missing_everywhere
FROM (
    SELECT ticker, unnest(['income_statement', 'balance_sheet', 'cashflow']) AS table_name,
        fiscal_year
    FROM spans
    EXCEPT SELECT * FROM present
)
