-- uses: record_values
WITH rules(endpoints, json_keys, wanted, max_length) AS (VALUES
    (['profile'], ['companyName', 'name', 'sector', 'industry', 'ceo'], 'text', 255),
    (['profile'], ['country'], 'text', 100),
    (['profile'], ['currency'], 'text', 50),
    (['profile'], ['website'], 'text', 500),
    (['profile'], ['price'], 'price', NULL),
    (['profile'], ['marketCap', 'mktCap'], 'whole', NULL),
    (['profile'], ['beta'], 'ratio', NULL),
    (['profile'], ['ipoDate'], 'day', NULL),
    (['profile'], ['isEtf', 'isActivelyTrading'], 'flag', NULL),
    (['income', 'balance', 'cashflow'], ['date'], 'day', NULL),
    (['income', 'balance', 'cashflow'], ['fiscalYear', 'period', 'reportedCurrency'], 'text', 20),
    (['income'], ['revenue', 'grossProfit', 'operatingIncome', 'netIncome',
        'weightedAverageShsOutDil'], 'whole', NULL),
    (['income'], ['eps'], 'ratio', NULL),
    (['balance'], ['cashAndShortTermInvestments', 'cashAndCashEquivalents', 'totalAssets',
        'totalDebt',
        'netDebt', 'totalStockholdersEquity', 'totalEquity'], 'whole', NULL),
    (['cashflow'], ['operatingCashFlow', 'netCashProvidedByOperatingActivities',
        'capitalExpenditure',
        'freeCashFlow', 'netIncome'], 'whole', NULL),
    (['ratios'], ['priceToEarningsRatioTTM', 'priceToBookRatioTTM', 'priceToSalesRatioTTM',
        'currentRatioTTM', 'debtToEquityRatioTTM', 'grossProfitMarginTTM',
        'operatingProfitMarginTTM',
        'netProfitMarginTTM'], 'ratio', NULL)
), by_key AS (
    SELECT unnest(json_keys) AS json_key,
        * FROM (SELECT unnest(endpoints) AS endpoint, * FROM rules)
)
SELECT response_id, record_pos, json_key, ticker, endpoint,
    CASE
        WHEN length(typed.text) > max_length THEN 'too_long'
        WHEN json_extract_string(to_json(typed), wanted) IS NOT NULL THEN NULL
        WHEN wanted IN ('whole', 'price', 'ratio') AND number IS NOT NULL THEN 'out_of_range'
        ELSE 'wrong_type'
    END AS violation
FROM record_values JOIN by_key USING (endpoint, json_key)
WHERE kind <> 'NULL' AND violation IS NOT NULL
    AND (record_pos = 1 OR endpoint NOT IN ('profile', 'ratios'))
