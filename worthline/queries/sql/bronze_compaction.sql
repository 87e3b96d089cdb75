SELECT * EXCLUDE (fmp_fetch_date, load_ts), min(fmp_fetch_date) AS first_fetch_date,
    max(fmp_fetch_date) AS last_fetch_date, count(*) AS copies
FROM income_statement
GROUP BY ALL
