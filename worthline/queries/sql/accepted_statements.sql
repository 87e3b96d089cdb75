-- Statement rows with a key, numbered from the most to the least preferred version.
-- uses: clean_statements
SELECT *, row_number() OVER (
    PARTITION BY table_name
    ORDER BY fmp_fetch_date DESC, load_ts DESC, statement_date DESC, revenue DESC,
        gross_profit DESC,
        operating_income DESC, net_income DESC, eps DESC, weighted_avg_shares_diluted DESC,
        cash_and_short_term_investments DESC, total_assets DESC, total_debt DESC, net_debt DESC,
        total_equity DESC, operating_cash_flow DESC, capital_expenditure DESC, free_cash_flow DESC,
        cashflow_net_income DESC, reported_currency DESC) AS preference
FROM clean_statements
WHERE ticker IS NOT NULL AND fiscal_year IS NOT NULL AND period IS NOT NULL
