-- uses: taken_responses
WITH taken AS (
    SELECT *, run_ts::DATE <= fetch_date AS is_loaded,
        table_name NOT IN ('api_run_log', 'ratios_ttm') AND rows_added > 0 AS is_streamed
    FROM taken_responses
)
SELECT table_name, fetch_date, if(is_loaded, run_id, NULL) AS run_id,
    count(*) FILTER (is_loaded) AS responses, count(*) FILTER (is_loaded) AS receipts,
    sum(if(is_loaded, rows_added, 0))::BIGINT AS rows_recorded,
    sum(rows_added)::BIGINT AS rows_stored, if(is_loaded, 'balanced', 'unrecorded') AS verdict
FROM taken
WHERE is_loaded OR is_streamed
GROUP BY ALL
