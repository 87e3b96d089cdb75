-- uses: accepted_statements
SELECT * FROM accepted_statements
QUALIFY preference = min(preference) OVER (PARTITION BY table_name, ticker, fiscal_year, period)
