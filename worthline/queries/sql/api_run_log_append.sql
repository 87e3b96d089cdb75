-- uses: decoded_responses, response_classify
SELECT (SELECT coalesce(max(log_id), 0) FROM api_run_log)
        + row_number() OVER (ORDER BY run_ts, response_id) AS log_id,
    run_ts, ticker, endpoint AS endpoint_name, left($redacted(url), 1000) AS request_url,
    status AS http_status_code, outcome = 'success' AS success_flag,
    left(coalesce($redacted(error), nullif(outcome, 'success')), 2000) AS error_message
FROM decoded_responses JOIN response_classify USING (response_id, ticker, endpoint)
