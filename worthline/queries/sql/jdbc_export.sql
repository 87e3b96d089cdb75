SELECT ticker, company_name, source
FROM index_tickers
WHERE length(ticker) <= 20 AND coalesce(length(company_name), 0) <= 255 AND length(source) <= 100
