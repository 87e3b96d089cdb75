-- uses: response_records, record_values
SELECT endpoint, json_key,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
        ELSE 'number'
    END AS json_type,
    count(*) AS records, count(*) / any_value(total) AS record_share,
    min(fmp_fetch_date) AS first_seen, max(fmp_fetch_date) AS last_seen,
    min(fmp_fetch_date) > any_value(first_day) AS is_new
FROM record_values JOIN (
    SELECT endpoint, count(*) AS total, min(fmp_fetch_date) AS first_day
    FROM response_records
    GROUP BY endpoint
) USING (endpoint)
GROUP BY ALL
