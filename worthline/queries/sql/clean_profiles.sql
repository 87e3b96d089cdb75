-- Cleaned profile rows, numbered from the most to the least preferred version.
WITH cleaned AS (
    SELECT * REPLACE (
        $ticker(ticker) AS ticker, $text(company_name) AS company_name, $text(sector) AS sector,
        $text(industry) AS industry, $text(country) AS country, $code(currency) AS currency,
        $text(website) AS website, $text(ceo) AS ceo
    )
    FROM company_profile
)
SELECT *, row_number() OVER (
    ORDER BY fmp_fetch_date DESC, load_ts DESC, company_name DESC, sector DESC, industry DESC,
        current_price DESC, market_cap DESC, beta DESC, country DESC, currency DESC, website DESC,
        ceo DESC, ipo_date DESC, is_etf DESC, is_actively_trading DESC) AS preference
FROM cleaned
WHERE ticker IS NOT NULL
