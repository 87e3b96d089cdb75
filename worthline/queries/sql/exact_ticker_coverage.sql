-- The true counts that rolling_ticker_coverage estimates.
-- uses: clean_log
SELECT DISTINCT run_date, endpoint_name, count(*) OVER span AS successes_30d,
    count(DISTINCT ticker) OVER span AS tickers_30d
FROM clean_log
WHERE success_flag AND ticker IS NOT NULL
WINDOW span AS (PARTITION BY endpoint_name ORDER BY run_date RANGE INTERVAL 29 DAYS PRECEDING)
