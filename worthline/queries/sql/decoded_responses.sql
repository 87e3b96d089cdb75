SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document,
    CASE WHEN error IS NULL AND status = 200 AND json_type(document) = 'ARRAY'
        THEN json_extract(document, '$[*]') END AS elements
FROM (SELECT DISTINCT * FROM api_responses)
