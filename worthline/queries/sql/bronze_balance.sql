-- uses: statement_records
SELECT response_id, record_pos, ticker, statement_date, fiscal_year, period,
    coalesce(nullif(v['cashAndShortTermInvestments'].whole, 0), v['cashAndCashEquivalents'].whole)
        AS cash_and_short_term_investments,
    v['totalAssets'].whole AS total_assets, v['totalDebt'].whole AS total_debt,
    v['netDebt'].whole AS net_debt,
    coalesce(nullif(v['totalStockholdersEquity'].whole, 0), v['totalEquity'].whole) AS total_equity,
    reported_currency, fmp_fetch_date, load_ts
FROM statement_records
WHERE endpoint = 'balance'
