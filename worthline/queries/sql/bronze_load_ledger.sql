-- uses: taken_responses
SELECT CASE WHEN run_ts::DATE > fetch_date THEN 3 WHEN table_name = 'api_run_log' THEN 1 ELSE 2 END
        AS load_no,
    table_name, fetch_date, run_id, count(*) AS responses, sum(rows_added)::BIGINT AS rows_added
FROM taken_responses
GROUP BY ALL
