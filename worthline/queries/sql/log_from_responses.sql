-- uses: api_run_log_append
SELECT * REPLACE (row_number() OVER (ORDER BY log_id) AS log_id) FROM api_run_log_append
