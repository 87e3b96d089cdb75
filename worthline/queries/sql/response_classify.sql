-- uses: decoded_responses
SELECT response_id, ticker, endpoint,
    CASE
        WHEN error IS NOT NULL THEN 'error'
        WHEN status IS DISTINCT FROM 200 THEN 'failed'
        WHEN coalesce(body, '') = ''
            OR json(document)::VARCHAR IN ('null', 'false', '""', '[]', '{}')
            OR try_cast(json(document)::VARCHAR AS DOUBLE) = 0 THEN 'empty'
        ELSE 'success'
    END AS outcome,
    coalesce(json_type(elements[1]) = 'OBJECT', false) AS has_record,
    coalesce(len([e FOR e IN elements IF json_type(e) = 'OBJECT']), 0)::INT AS record_count
FROM decoded_responses
