-- uses: statement_history, statement_ratios
WITH periods AS (
    SELECT * FROM statement_history JOIN statement_ratios USING (ticker, fiscal_year, period)
), judged AS (
    SELECT x.ticker, x.fiscal_year, x.period, [
        x.net_income > 0, x.operating_cash_flow > 0, x.operating_cash_flow > x.net_income,
        x.stmt_roa > y.stmt_roa, x.stmt_gross_margin > y.stmt_gross_margin,
        x.stmt_asset_turnover > y.stmt_asset_turnover,
        x.stmt_debt_to_assets <= y.stmt_debt_to_assets,
        x.weighted_avg_shares_diluted <= y.weighted_avg_shares_diluted
    ] AS signals
    FROM periods x LEFT JOIN periods y
        ON y.ticker = x.ticker AND y.period = x.period AND y.fiscal_year = x.fiscal_year - 1
)
SELECT ticker, fiscal_year, period, len([s FOR s IN signals IF s])::INT AS quality_score,
    list_count(signals)::INT AS signals_known
FROM judged
