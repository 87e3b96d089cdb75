-- uses: bronze_tickers
SELECT table_name, count(*) AS row_count, count(*) - count($ticker(ticker)) AS null_keys
FROM bronze_tickers
GROUP BY table_name
