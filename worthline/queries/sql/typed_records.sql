-- Each record with a map v from its keys to their typed values.
-- uses: response_records, record_values
SELECT * EXCLUDE (element)
FROM response_records LEFT JOIN (
    SELECT response_id, record_pos, map_from_entries(list((json_key, typed))) AS v
    FROM record_values
    GROUP BY ALL
) USING (response_id, record_pos)
