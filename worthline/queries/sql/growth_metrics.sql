-- uses: statement_history
SELECT x.ticker, x.fiscal_year, x.period,
    (x.revenue::DOUBLE - y.revenue) / nullif(abs(y.revenue::DOUBLE), 0) AS revenue_yoy,
    if(x.revenue > 0 AND z.revenue > 0, cbrt(x.revenue / z.revenue) - 1, NULL) AS revenue_cagr3,
    (x.net_income::DOUBLE - y.net_income) / nullif(abs(y.net_income::DOUBLE), 0) AS net_income_yoy,
    if(x.net_income > 0 AND z.net_income > 0, cbrt(x.net_income / z.net_income) - 1, NULL)
        AS net_income_cagr3,
    (x.eps::DOUBLE - y.eps) / nullif(abs(y.eps), 0) AS eps_yoy,
    if(x.eps > 0 AND z.eps > 0, cbrt(x.eps / z.eps) - 1, NULL) AS eps_cagr3,
    (x.free_cash_flow::DOUBLE - y.free_cash_flow) / nullif(abs(y.free_cash_flow::DOUBLE), 0)
        AS free_cash_flow_yoy,
    if(x.free_cash_flow > 0 AND z.free_cash_flow > 0,
        cbrt(x.free_cash_flow / z.free_cash_flow) - 1, NULL)
        AS free_cash_flow_cagr3
FROM statement_history x
LEFT JOIN statement_history y
    ON y.ticker = x.ticker AND y.period = x.period AND y.fiscal_year = x.fiscal_year - 1
LEFT JOIN statement_history z
    ON z.ticker = x.ticker AND z.period = x.period AND z.fiscal_year = x.fiscal_year - 3
