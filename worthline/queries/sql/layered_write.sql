SELECT * REPLACE ($redacted(url) AS url, $redacted(error) AS error) FROM api_responses
