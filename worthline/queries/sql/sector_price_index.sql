-- uses: clean_profiles
WITH quotes AS (
    SELECT * FROM clean_profiles
    WHERE currency IS NOT NULL AND current_price > 0 AND market_cap > 0
    QUALIFY preference = min(preference) OVER (PARTITION BY ticker, fmp_fetch_date)
), standing AS (
    SELECT *, fmp_fetch_date + age::INT AS day FROM quotes, range(91) ages(age)
    QUALIFY age = min(age) OVER (PARTITION BY ticker, day)
), days AS (
    SELECT coalesce(y.sector, '(unknown)') AS sector, y.currency, t.day AS index_date,
        count(*) AS members,
        sum(y.market_cap * (t.current_price::DOUBLE / y.current_price::DOUBLE)) / sum(y.market_cap)
            AS day_factor
    FROM standing t JOIN standing y ON y.ticker = t.ticker AND y.day = t.day - 1
    WHERE t.day <= (SELECT max(fmp_fetch_date) FROM company_profile)
    GROUP BY ALL
)
SELECT *,
    100 * product(day_factor) OVER (PARTITION BY sector, currency ORDER BY index_date)
        AS index_level
FROM days
