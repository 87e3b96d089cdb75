SELECT time_bucket(INTERVAL 30 MINUTES, run_ts) - to_minutes(back) AS window_start, endpoint_name,
    count(*) AS requests, count(*) FILTER (NOT success_flag) AS failures,
    failures / requests AS failure_rate, failures >= 3 AND 2 * failures >= requests AS outage
FROM api_run_log, (VALUES (0), (30)) AS shifts(back)
GROUP BY window_start, endpoint_name
