-- uses: statement_history
SELECT ticker, fiscal_year, period,
    gross_profit / nullif(revenue, 0) AS stmt_gross_margin,
    operating_income / nullif(revenue, 0) AS stmt_operating_margin,
    net_income / nullif(revenue, 0) AS stmt_net_margin,
    free_cash_flow / nullif(revenue, 0) AS stmt_fcf_margin,
    total_debt / nullif(total_equity, 0) AS stmt_debt_to_equity,
    total_debt / nullif(total_assets, 0) AS stmt_debt_to_assets,
    revenue / nullif(total_assets, 0) AS stmt_asset_turnover,
    net_income / nullif(total_equity, 0) AS stmt_roe,
    net_income / nullif(total_assets, 0) AS stmt_roa
FROM statement_history
