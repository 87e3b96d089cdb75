-- uses: listed_tickers
SELECT DISTINCT ticker, company_name, 'CSV lists' AS source
FROM listed_tickers LEFT JOIN index_tickers USING (ticker)
WHERE len(ticker) <= 20 AND coalesce(len(company_name), 0) <= 255
