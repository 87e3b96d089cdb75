-- Every value of every record, with what it would be in a column of each type.
-- uses: response_records
WITH entries AS (
    SELECT * EXCLUDE (element), json_type(element, '/' || json_key) AS kind,
        json_extract_string(element, '/' || json_key) AS spelled
    FROM (SELECT *, unnest(json_keys(element)) AS json_key FROM response_records)
)
SELECT *,
    CASE WHEN regexp_full_match(spelled, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN spelled END
        AS number,
    {
        'text': CASE WHEN kind IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN spelled END,
        'whole': try_cast(trunc(try_cast(number AS DECIMAL(38, 18))) AS BIGINT),
        'price': try_cast(try_cast(number AS DECIMAL(38, 20)) AS DECIMAL(18, 4)),
        'ratio': try_cast(try_cast(number AS DECIMAL(38, 20)) AS DECIMAL(18, 6)),
        'real': CASE WHEN isfinite(try_cast(number AS DOUBLE)) THEN try_cast(number AS DOUBLE) END,
        'day': CASE WHEN regexp_full_match(spelled,
            '\d{4}-\d\d-\d\d') THEN try_cast(spelled AS DATE) END,
        'flag': CASE WHEN kind = 'BOOLEAN' THEN spelled = 'true' END
    } AS typed
FROM entries
