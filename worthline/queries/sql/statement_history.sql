-- uses: current_statements, profile_current
SELECT ticker, fiscal_year, period, company_name, sector,
    coalesce(c.statement_date, i.statement_date, b.statement_date) AS statement_date,
    coalesce(c.reported_currency, i.reported_currency, b.reported_currency) AS reported_currency,
    i.revenue, i.gross_profit, i.operating_income, i.net_income, i.eps,
    i.weighted_avg_shares_diluted,
    b.cash_and_short_term_investments, b.total_assets, b.total_debt, b.net_debt, b.total_equity,
    c.operating_cash_flow, c.capital_expenditure, c.free_cash_flow
FROM (FROM current_statements WHERE table_name = 'income_statement') i
FULL JOIN (FROM current_statements WHERE table_name = 'balance_sheet') b
    USING (ticker, fiscal_year, period)
FULL JOIN (FROM current_statements WHERE table_name = 'cashflow') c
    USING (ticker, fiscal_year, period)
LEFT JOIN profile_current USING (ticker)
