-- uses: data_rows, endpoints, clean_log
WITH logged AS (
    SELECT ticker, endpoint, run_date AS fetch_date, count(*) AS successes
    FROM clean_log JOIN endpoints ON endpoint = endpoint_name
    WHERE success_flag
    GROUP BY 1, 2, 3
), loaded AS (
    SELECT $ticker(ticker) AS ticker, endpoint, fmp_fetch_date AS fetch_date, count(*) AS copies
    FROM data_rows JOIN endpoints USING (table_name)
    GROUP BY 1, 2, 3
)
SELECT ticker, endpoint, fetch_date, coalesce(successes, 0) AS logged_successes,
    coalesce(copies, 0) AS stored_rows, if(copies IS NULL, 'not_stored', 'not_logged') AS problem
FROM logged FULL JOIN loaded USING (ticker, endpoint, fetch_date)
WHERE ticker IS NOT NULL AND (successes IS NULL OR copies IS NULL)
