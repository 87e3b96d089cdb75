-- uses: data_rows, pulled_rows, decoded_responses
SELECT table_name, count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_added,
    count(*) AS rows_after, count(DISTINCT ticker) AS tickers_after
FROM (
    SELECT table_name, ticker, false AS is_new FROM data_rows
    UNION ALL SELECT table_name, ticker, true FROM pulled_rows
    UNION ALL SELECT 'api_run_log', ticker, false FROM api_run_log
    UNION ALL SELECT 'api_run_log', ticker, true FROM decoded_responses
)
GROUP BY table_name
