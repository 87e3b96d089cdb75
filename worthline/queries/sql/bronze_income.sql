-- uses: statement_records
SELECT response_id, record_pos, ticker, statement_date, fiscal_year, period,
    v['revenue'].whole AS revenue, v['grossProfit'].whole AS gross_profit,
    v['operatingIncome'].whole AS operating_income, v['netIncome'].whole AS net_income,
    v['eps'].ratio AS eps, v['weightedAverageShsOutDil'].whole AS weighted_avg_shares_diluted,
    reported_currency, fmp_fetch_date, load_ts
FROM statement_records
WHERE endpoint = 'income'
