-- uses: request_plan
SELECT batch_id, min(ticker) AS first_ticker, max(ticker) AS last_ticker, count(*) AS requests,
    count(*) / 4 AS seconds
FROM request_plan
GROUP BY batch_id
