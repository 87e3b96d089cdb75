WITH stored AS (
    SELECT 'api_run_log' AS table_name, log_id AS row_id, run_ts, request_url AS address,
        error_message AS message
    FROM api_run_log
    UNION
    SELECT 'api_responses', response_id, run_ts, url, error FROM api_responses
)
SELECT table_name, row_id, run_ts, $redacted(address) AS url, $redacted(message) AS error,
    len([
        key FOR key IN regexp_extract_all(
            concat_ws('&', address, message), 'apikey=([^&''"\t-\r\x{85}\pZ]*)', 1)
        IF key NOT IN ('', '***')
    ])::INT AS keys_removed
FROM stored
WHERE keys_removed > 0
