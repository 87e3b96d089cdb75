-- uses: endpoints
WITH dated AS (
    SELECT *, if(ticker IS NULL, NULL, coalesce($ticker(ticker), '')) AS trimmed,
        run_ts::DATE = max(run_ts::DATE) OVER () AS is_today
    FROM api_run_log
)
SELECT t.ticker, endpoint, count(*) FILTER (is_today) AS attempts,
    max(run_ts) FILTER (success_flag AND NOT is_today) AS last_success_ts
FROM index_tickers t CROSS JOIN endpoints
LEFT JOIN dated ON trimmed = t.ticker AND endpoint_name = endpoint
GROUP BY ALL
HAVING count(*) FILTER (is_today AND success_flag) = 0
