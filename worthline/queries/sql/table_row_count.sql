-- uses: bronze_tickers
SELECT table_name, count(*) AS row_count FROM bronze_tickers GROUP BY table_name
