-- The ticker of every row in the seven bronze tables.
-- uses: data_rows
SELECT table_name, ticker FROM data_rows
UNION ALL SELECT 'index_tickers', ticker FROM index_tickers
UNION ALL SELECT 'api_run_log', ticker FROM api_run_log
