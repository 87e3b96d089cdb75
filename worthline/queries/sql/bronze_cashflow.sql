-- uses: statement_records
SELECT response_id, record_pos, ticker, statement_date, fiscal_year, period,
    coalesce(nullif(v['operatingCashFlow'].whole, 0),
        v['netCashProvidedByOperatingActivities'].whole)
        AS operating_cash_flow,
    v['capitalExpenditure'].whole AS capital_expenditure, v['freeCashFlow'].whole AS free_cash_flow,
    v['netIncome'].whole AS net_income, reported_currency, fmp_fetch_date, load_ts
FROM statement_records
WHERE endpoint = 'cashflow'
