SELECT * REPLACE ($ticker(ticker) AS ticker), run_ts::DATE AS run_date FROM api_run_log
