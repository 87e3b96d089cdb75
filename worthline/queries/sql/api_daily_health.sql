-- uses: clean_log
WITH days AS (
    SELECT run_date, endpoint_name, count(*) AS requests,
        count(*) FILTER (success_flag) AS successes,
        count(*) FILTER (NOT success_flag AND http_status_code = 429) AS throttled,
        count(*) FILTER (NOT success_flag AND http_status_code BETWEEN 500 AND 599)
            AS server_errors,
        count(*) FILTER (NOT success_flag AND http_status_code IS NULL) AS no_reply,
        count(DISTINCT ticker) AS tickers
    FROM clean_log
    GROUP BY ALL
)
SELECT *, sum(successes) OVER span / sum(requests) OVER span AS success_rate_7d
FROM days
WINDOW span AS (PARTITION BY endpoint_name ORDER BY run_date RANGE INTERVAL 6 DAYS PRECEDING)
