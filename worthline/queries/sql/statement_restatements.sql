-- uses: accepted_statements
WITH fetches AS (
    SELECT ticker, fiscal_year, period, fmp_fetch_date, revenue, net_income, total_assets,
        total_equity,
        free_cash_flow
    FROM accepted_statements
    QUALIFY preference = min(preference) OVER (
        PARTITION BY table_name, ticker, fiscal_year, period, fmp_fetch_date)
)
SELECT ticker, fiscal_year, period, metric, fmp_fetch_date AS changed_on,
    lag(fmp_fetch_date) OVER series AS previous_fetch_date, lag(new_value) OVER series AS old_value,
    new_value
FROM fetches
    UNPIVOT (new_value FOR metric IN (revenue, net_income, total_assets, total_equity,
        free_cash_flow))
WINDOW series AS (PARTITION BY ticker, fiscal_year, period, metric ORDER BY fmp_fetch_date)
QUALIFY old_value <> new_value
