-- uses: decoded_responses
SELECT response_id,
    CASE
        WHEN body IS NULL THEN NULL
        WHEN document IS NULL THEN 'text'
        WHEN json_type(document) = 'VARCHAR' THEN 'string'
        WHEN json_type(document) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(document))
    END AS body_type
FROM decoded_responses
