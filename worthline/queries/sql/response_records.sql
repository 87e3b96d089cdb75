-- uses: decoded_responses
SELECT * FROM (
    SELECT response_id, generate_subscripts(elements, 1)::INT AS record_pos, ticker, endpoint,
        fetch_date AS fmp_fetch_date, run_ts AS load_ts, unnest(elements) AS element
    FROM decoded_responses
)
WHERE json_type(element) = 'OBJECT'
