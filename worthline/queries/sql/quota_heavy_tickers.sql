-- uses: clean_log
SELECT date_trunc('month', run_ts)::DATE AS month_start, ticker,
    (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS month_requests, count(*) AS requests
FROM clean_log
WHERE ticker IS NOT NULL
GROUP BY month_start, ticker
QUALIFY 100 * requests >= month_requests
