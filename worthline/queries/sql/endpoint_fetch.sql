-- uses: endpoints, response_classify
WITH answers AS (
    SELECT * FROM api_responses JOIN response_classify USING (response_id, ticker, endpoint)
    QUALIFY row_number() OVER (PARTITION BY ticker, endpoint ORDER BY run_ts, response_id) = 1
)
SELECT ticker, endpoint, status, coalesce(outcome, 'error') AS outcome, sha256(body) AS body_sha256
FROM index_tickers CROSS JOIN endpoints LEFT JOIN answers USING (ticker, endpoint)
