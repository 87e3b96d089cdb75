-- uses: typed_records
WITH typed AS (
    SELECT response_id, ticker,
        coalesce(nullif(v['companyName'].text, ''), v['name'].text) AS company_name,
        v['sector'].text AS sector, v['industry'].text AS industry,
        v['price'].price AS current_price,
        coalesce(nullif(v['marketCap'].whole, 0), v['mktCap'].whole) AS market_cap,
        v['beta'].ratio AS beta, v['country'].text AS country, v['currency'].text AS currency,
        v['website'].text AS website, v['ceo'].text AS ceo, v['ipoDate'].day AS ipo_date,
        v['isEtf'].flag AS is_etf, v['isActivelyTrading'].flag AS is_actively_trading,
        fmp_fetch_date, load_ts
    FROM typed_records
    WHERE endpoint = 'profile' AND record_pos = 1
)
SELECT * REPLACE (
    if(length(company_name) <= 255, company_name, NULL) AS company_name,
    if(length(sector) <= 255, sector, NULL) AS sector,
    if(length(industry) <= 255, industry, NULL) AS industry,
    if(length(country) <= 100, country, NULL) AS country,
    if(length(currency) <= 50, currency, NULL) AS currency,
    if(length(website) <= 500, website, NULL) AS website,
    if(length(ceo) <= 255, ceo, NULL) AS ceo
)
FROM typed
