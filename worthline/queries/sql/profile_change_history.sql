-- uses: clean_profiles
WITH days AS (
    SELECT * FROM clean_profiles
    QUALIFY preference = min(preference) OVER (PARTITION BY ticker, fmp_fetch_date)
), filled AS (
    SELECT ticker, fmp_fetch_date AS seen, lead(fmp_fetch_date) OVER by_day AS next_seen,
        last_value(company_name IGNORE NULLS) OVER by_day AS company_name,
        last_value(sector IGNORE NULLS) OVER by_day AS sector,
        last_value(industry IGNORE NULLS) OVER by_day AS industry,
        last_value(ceo IGNORE NULLS) OVER by_day AS ceo,
        last_value(is_actively_trading IGNORE NULLS) OVER by_day AS is_actively_trading
    FROM days
    WINDOW by_day AS (PARTITION BY ticker ORDER BY fmp_fetch_date)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY seen) - row_number() OVER (
        PARTITION BY ticker, company_name, sector, industry, ceo,
            is_actively_trading ORDER BY seen) AS run
    FROM filled
)
SELECT ticker, min(seen) AS valid_from, last(next_seen ORDER BY seen) AS valid_to, company_name,
    sector,
    industry, ceo, is_actively_trading, count(*) AS fetch_days
FROM runs
GROUP BY ticker, company_name, sector, industry, ceo, is_actively_trading, run
