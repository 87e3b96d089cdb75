-- uses: clean_log, endpoints
SELECT ticker, run_date, sum(sent)::BIGINT AS requests, count(done_at)::INT AS endpoints_done,
    CASE WHEN count(done_at) = 5 THEN max(done_at) END AS completed_at
FROM (
    SELECT ticker, run_date, endpoint, count(*) AS sent,
        min(run_ts) FILTER (success_flag) AS done_at
    FROM clean_log JOIN endpoints ON endpoint = endpoint_name
    WHERE ticker IS NOT NULL
    GROUP BY ALL
)
GROUP BY ticker, run_date
