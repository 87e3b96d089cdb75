-- uses: profile_current, latest_years
SELECT ticker, company_name, sector, current_price, fiscal_year,
    coalesce(years_known, 0) AS years_known,
    revenue, free_cash_flow, net_debt, stmt_net_margin, stmt_roe, revenue_yoy, revenue_cagr3,
    quality_score, signals_known
FROM profile_current FULL JOIN latest_years USING (ticker)
