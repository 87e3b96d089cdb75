-- uses: clean_profiles
SELECT ticker, fmp_fetch_date AS price_date,
    first(current_price ORDER BY load_ts DESC, current_price DESC) AS price
FROM clean_profiles
WHERE current_price > 0
GROUP BY ticker, price_date
