-- uses: endpoints, response_classify, valid_pages, page_members
WITH replies AS (
    SELECT url, page_id, status, html,
        CASE WHEN json_valid(html) THEN json(html)::VARCHAR END AS value
    FROM member_lists LEFT JOIN constituent_pages USING (list_id)
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
), tickers AS (
    SELECT ticker FROM index_tickers
    UNION
    SELECT ticker FROM page_members JOIN valid_pages USING (page_id) JOIN replies USING (page_id)
), answers AS (
    SELECT ticker, endpoint, status, outcome, body
    FROM api_responses JOIN response_classify USING (response_id, ticker, endpoint)
    QUALIFY row_number() OVER (PARTITION BY ticker, endpoint ORDER BY run_ts, response_id) = 1
)
SELECT ticker, endpoint,
    'https://api.provider.example/stable/' || path || '?symbol='
        || replace(replace(replace(url_encode(ticker), '%20', '+'), '%2A', '*'), '~', '%7E')
        || depth AS url,
    status, coalesce(outcome, 'error') AS outcome, sha256(body) AS body_sha256
FROM tickers CROSS JOIN endpoints LEFT JOIN answers USING (ticker, endpoint)
UNION ALL
SELECT NULL, 'constituents', $redacted(url), status,
    CASE
        WHEN page_id IS NULL THEN 'error'
        WHEN status IS DISTINCT FROM 200 THEN 'failed'
        WHEN coalesce(html, '') = '' OR value IN ('null', 'false', '""', '[]', '{}')
            OR try_cast(value AS DOUBLE) = 0 THEN 'empty'
        ELSE 'success'
    END,
    sha256(html)
FROM replies
