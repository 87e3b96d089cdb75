-- uses: clean_statements
SELECT table_name, ticker, statement_date, fiscal_year, period, reported_currency, fmp_fetch_date,
    load_ts,
    CASE
        WHEN ticker IS NULL THEN 'no_ticker'
        WHEN fiscal_year IS NULL THEN 'no_year'
        WHEN period IS NULL THEN 'no_period'
    END AS reject_reason
FROM clean_statements
