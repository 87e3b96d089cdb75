-- uses: decoded_responses
SELECT response_id,
    CASE WHEN json_type(elements[1]) = 'OBJECT'
        THEN coalesce(array_to_string(list_sort(json_keys(elements[1])), ','), '') END AS json_keys
FROM decoded_responses
