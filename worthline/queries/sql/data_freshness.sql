-- uses: data_rows, endpoints
WITH latest AS (
    SELECT coalesce($ticker(ticker), '') AS ticker, table_name,
        max(fmp_fetch_date) AS last_fetch_date
    FROM data_rows
    GROUP BY 1, 2
)
SELECT ticker, table_name, last_fetch_date, (newest - last_fetch_date)::INT AS age_days,
    CASE WHEN age_days IS NULL THEN 'missing' WHEN age_days > 7 THEN 'stale' ELSE 'fresh' END
        AS freshness
FROM index_tickers CROSS JOIN endpoints
    CROSS JOIN (SELECT max(fmp_fetch_date) AS newest FROM data_rows)
LEFT JOIN latest USING (ticker, table_name)
