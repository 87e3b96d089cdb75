-- uses: clean_log
WITH runs AS (
    SELECT *, lead(run_ts) OVER series AS next_ts,
        row_number() OVER series - row_number() OVER (
            PARTITION BY ticker, endpoint_name, success_flag ORDER BY run_ts, log_id) AS run
    FROM clean_log
    WHERE ticker IS NOT NULL
    WINDOW series AS (PARTITION BY ticker, endpoint_name ORDER BY run_ts, log_id)
)
SELECT first(log_id ORDER BY run_ts, log_id) AS first_log_id, ticker, endpoint_name,
    count(*) AS failures, min(run_ts) AS started_at, max(run_ts) AS ended_at,
    last(http_status_code ORDER BY run_ts, log_id) AS last_status,
    last(next_ts ORDER BY run_ts, log_id) AS recovered_at
FROM runs
WHERE NOT success_flag
GROUP BY ticker, endpoint_name, run
HAVING count(*) >= 3
