-- uses: endpoints, endpoint_fetch
WITH turns AS (
    SELECT t.ticker, max(run_ts::DATE) AS last_asked
    FROM index_tickers t CROSS JOIN endpoints
    LEFT JOIN api_run_log l ON l.ticker = t.ticker AND endpoint_name = endpoint
    GROUP BY t.ticker, endpoint
), waiting AS (
    SELECT ticker, if(count(last_asked) = 5, min(last_asked), NULL) AS since,
        (SELECT max(run_ts)::DATE + 1 FROM api_run_log) AS fetch_date,
        greatest(5, 3 * count(*) OVER ()) AS quota
    FROM turns
    GROUP BY ticker
), first_day AS (
    SELECT *, 5 * row_number() OVER (ORDER BY since NULLS FIRST, ticker) <= quota AS is_asked
    FROM waiting
), asked AS (
    SELECT fetch_date, ticker FROM first_day WHERE is_asked
    UNION ALL
    SELECT fetch_date + 1, ticker FROM first_day
    QUALIFY 5 * row_number() OVER (ORDER BY if(is_asked, fetch_date, since) NULLS FIRST, ticker)
        <= quota
)
SELECT fetch_date, ticker, endpoint, status, outcome, body_sha256
FROM asked JOIN endpoint_fetch USING (ticker)
