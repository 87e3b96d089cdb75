-- Each response once for every table that takes it, with the rows that it adds there.
-- uses: decoded_responses, endpoints, pulled_rows
WITH given AS (
    SELECT (document->>'response_id')::BIGINT AS response_id, count(*) AS rows_added
    FROM pulled_rows
    GROUP BY ALL
)
SELECT table_name, fetch_date, run_id, run_ts, coalesce(rows_added, 0) AS rows_added
FROM decoded_responses JOIN endpoints USING (endpoint) LEFT JOIN given USING (response_id)
UNION ALL SELECT 'api_run_log', fetch_date, run_id, run_ts, 1 FROM decoded_responses
