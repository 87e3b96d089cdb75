-- uses: statement_history
WITH quarters AS (
    SELECT *, fiscal_year * 4 + try_cast(period[2] AS INT) AS place
    FROM statement_history
    WHERE period IN ('Q1', 'Q2', 'Q3', 'Q4')
)
SELECT x.ticker, x.fiscal_year, x.period,
    if(count(y.revenue) = 4, sum(y.revenue), NULL)::DECIMAL(38, 0) AS ttm_revenue,
    if(count(y.net_income) = 4, sum(y.net_income), NULL)::DECIMAL(38, 0) AS ttm_net_income,
    if(count(y.free_cash_flow) = 4, sum(y.free_cash_flow), NULL)::DECIMAL(38, 0)
        AS ttm_free_cash_flow,
    ttm_net_income / nullif(ttm_revenue, 0) AS ttm_net_margin
FROM quarters x JOIN quarters y ON y.ticker = x.ticker AND x.place - y.place BETWEEN 0 AND 3
GROUP BY x.ticker, x.fiscal_year, x.period
HAVING count(*) = 4
