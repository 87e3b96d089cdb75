-- Each company's value and verdict on every day with a positive price, from what was known by then.
-- uses: clean_profiles, accepted_statements
WITH quotes AS (
    SELECT *, fmp_fetch_date AS as_of FROM clean_profiles
    QUALIFY preference = min(preference) OVER (PARTITION BY ticker, fmp_fetch_date)
), versions AS (
    SELECT q.as_of, s.*
    FROM quotes q JOIN accepted_statements s ON s.ticker = q.ticker AND s.fmp_fetch_date <= q.as_of
    WHERE period = 'FY'
    QUALIFY s.preference
        = min(s.preference) OVER (PARTITION BY as_of, table_name, s.ticker, fiscal_year)
), yearly AS (
    SELECT as_of, ticker, fiscal_year, max(revenue) AS revenue, max(free_cash_flow) AS cash,
        max(net_debt) AS debt, max(weighted_avg_shares_diluted) AS shares,
        max(net_income) AS income, max(operating_cash_flow) AS inflow,
        max(net_income) / nullif(max(total_assets), 0) AS roa,
        max(gross_profit) / nullif(max(revenue), 0) AS gross_margin,
        max(revenue) / nullif(max(total_assets), 0) AS turnover,
        max(total_debt) / nullif(max(total_assets), 0) AS leverage,
        arg_min(reported_currency, list_position(['cashflow', 'income_statement', 'balance_sheet'],
            table_name)) AS reported_in
    FROM versions
    GROUP BY ALL
), bases AS (
    SELECT x.*,
        (1 + greatest(-0.05, least(0.15,
            if(x.revenue > 0 AND z.revenue > 0, cbrt(x.revenue / z.revenue) - 1, 0.05)
        ))) / 1.1 AS q,
        len([signal FOR signal IN [
            x.income > 0, x.inflow > 0, x.inflow > x.income, x.roa > y.roa,
            x.gross_margin > y.gross_margin, x.turnover > y.turnover, x.leverage <= y.leverage,
            x.shares <= y.shares
        ] IF signal]) AS quality_score
    FROM yearly x
    LEFT JOIN yearly y
        ON y.as_of = x.as_of AND y.ticker = x.ticker AND y.fiscal_year = x.fiscal_year - 1
    LEFT JOIN yearly z
        ON z.as_of = x.as_of AND z.ticker = x.ticker AND z.fiscal_year = x.fiscal_year - 3
    QUALIFY x.fiscal_year = max(x.fiscal_year) OVER (PARTITION BY x.as_of, x.ticker)
)
SELECT ticker, as_of, current_price, is_actively_trading,
    if(cash > 0 AND shares > 0 AND reported_in = currency,
        (cash * (q + q^2 + q^3 + q^4 + q^5 + q^5 * 1.025 / 0.075) - debt) / shares, NULL)
        AS intrinsic_value,
    intrinsic_value > 0 AND 1 - current_price / intrinsic_value >= 0.25 AND quality_score >= 4
        AND is_actively_trading AND NOT is_etf AS qualifies
FROM quotes LEFT JOIN bases USING (as_of, ticker)
WHERE current_price > 0
