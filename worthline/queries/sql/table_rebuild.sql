-- uses: pulled_rows
SELECT table_name, fmp_fetch_date, count(*) AS row_count, count(DISTINCT ticker) AS tickers,
    count(*) FILTER (NOT list_contains(json_type(document, '$.*'), 'NULL')) AS complete_rows
FROM pulled_rows
GROUP BY ALL
