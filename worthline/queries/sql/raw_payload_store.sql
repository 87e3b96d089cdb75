SELECT DISTINCT response_id, run_id, fetch_date, status, $redacted(url) AS url,
    $redacted(error) AS error, sha256(body) AS body_sha256
FROM api_responses
