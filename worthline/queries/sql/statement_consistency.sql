-- uses: current_statements
WITH income AS (FROM current_statements WHERE table_name = 'income_statement'),
cash AS (FROM current_statements WHERE table_name = 'cashflow'),
checks AS (
    SELECT ticker, fiscal_year, period, 'free_cash_flow' AS check_name, free_cash_flow AS reported,
        operating_cash_flow::HUGEINT + capital_expenditure AS expected
    FROM cash
    UNION ALL
    SELECT ticker, fiscal_year, period, 'net_income', cash.cashflow_net_income, income.net_income
    FROM cash JOIN income USING (ticker, fiscal_year, period)
    UNION ALL
    SELECT ticker, fiscal_year, 'FY', 'quarter_sum', any_value(y.revenue), sum(q.revenue)
    FROM income y JOIN income q USING (ticker, fiscal_year)
    WHERE y.period = 'FY' AND q.period IN ('Q1', 'Q2', 'Q3', 'Q4')
    GROUP BY ticker, fiscal_year
    HAVING count(q.revenue) = 4
)
SELECT * REPLACE (expected::DECIMAL(38, 0) AS expected)
FROM checks
WHERE 100 * abs(reported - expected) > abs(expected)
