-- uses: newest_records
WITH replies AS (
    SELECT ticker, count(*)::INT AS endpoints_seen, max(run_ts) AS updated_at,
        any_value(v) FILTER (endpoint = 'profile') AS p,
        any_value(v) FILTER (endpoint = 'income') AS i,
        any_value(v) FILTER (endpoint = 'balance') AS b,
        any_value(v) FILTER (endpoint = 'cashflow') AS c,
        any_value(v) FILTER (endpoint = 'ratios') AS r
    FROM newest_records
    GROUP BY ticker
)
SELECT ticker, coalesce(nullif(p['companyName'].text, ''), p['name'].text) AS company_name,
    p['sector'].text AS sector, p['industry'].text AS industry, p['price'].real AS current_price,
    coalesce(nullif(p['marketCap'].whole, 0), p['mktCap'].whole) AS market_cap,
    coalesce(nullif(p['sharesOutstanding'].whole, 0),
        nullif(i['weightedAverageShsOutDil'].whole, 0),
        i['weightedAverageShsOut'].whole) AS shares_outstanding,
    i['revenue'].whole AS revenue, i['grossProfit'].whole AS gross_profit,
    i['operatingIncome'].whole AS operating_income, i['netIncome'].whole AS net_income,
    i['eps'].real AS eps, i['weightedAverageShsOutDil'].whole AS weighted_avg_shares_diluted,
    coalesce(nullif(c['operatingCashFlow'].whole, 0),
        c['netCashProvidedByOperatingActivities'].whole)
        AS operating_cash_flow,
    c['freeCashFlow'].whole AS free_cash_flow, c['capitalExpenditure'].whole AS capital_expenditure,
    coalesce(nullif(b['cashAndShortTermInvestments'].whole, 0), b['cashAndCashEquivalents'].whole)
        AS cash_and_short_term_investments,
    b['totalDebt'].whole AS total_debt, b['netDebt'].whole AS net_debt,
    coalesce(nullif(b['totalStockholdersEquity'].whole, 0), b['totalEquity'].whole) AS total_equity,
    r['priceToEarningsRatioTTM'].real AS pe_ratio, r['priceToBookRatioTTM'].real AS price_to_book,
    r['priceToSalesRatioTTM'].real AS price_to_sales, r['currentRatioTTM'].real AS current_ratio,
    r['debtToEquityRatioTTM'].real AS debt_to_equity,
    r['grossProfitMarginTTM'].real AS gross_margin,
    r['operatingProfitMarginTTM'].real AS operating_margin,
    r['netProfitMarginTTM'].real AS net_margin,
    net_income / nullif(total_equity, 0) AS roe,
    net_income / nullif(b['totalAssets'].whole, 0) AS roa,
    endpoints_seen, updated_at
FROM replies
