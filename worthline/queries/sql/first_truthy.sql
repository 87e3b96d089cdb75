-- uses: typed_records
SELECT column_name, count(*) AS records,
    count(*) FILTER (if(json_key = 'companyName', v[json_key].text <> '', v[json_key].whole <> 0)
        IS NOT TRUE) AS fallbacks
FROM typed_records JOIN (VALUES
    ('profile', 'company_name', 'companyName'),
    ('profile', 'market_cap', 'marketCap'),
    ('balance', 'cash_and_short_term_investments', 'cashAndShortTermInvestments'),
    ('balance', 'total_equity', 'totalStockholdersEquity'),
    ('cashflow', 'operating_cash_flow', 'operatingCashFlow')
) AS preferred(endpoint, column_name, json_key) USING (endpoint)
WHERE record_pos = 1
GROUP BY column_name
