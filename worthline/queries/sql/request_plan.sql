-- uses: endpoints
SELECT ticker, endpoint,
    'https://api.provider.example/stable/' || path || '?symbol='
        || replace(replace(replace(url_encode(ticker), '%20', '+'), '%2A', '*'), '~', '%7E')
        || depth AS url,
    (dense_rank() OVER (ORDER BY ticker) - 1) // 20 AS batch_id
FROM index_tickers, endpoints
