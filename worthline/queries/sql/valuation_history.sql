-- uses: clean_profiles, accepted_statements
WITH days AS (
    SELECT unnest(generate_series(min(fmp_fetch_date), max(fmp_fetch_date), INTERVAL 1 DAY))::DATE
        AS as_of
    FROM company_profile
), ends AS (
    SELECT as_of FROM days WHERE quarter(as_of) <> quarter(as_of + 1)
), quotes AS (
    SELECT * FROM ends JOIN clean_profiles ON fmp_fetch_date <= as_of
    QUALIFY preference = min(preference) OVER (PARTITION BY as_of, ticker)
), versions AS (
    SELECT * FROM ends JOIN accepted_statements ON fmp_fetch_date <= as_of
    WHERE period = 'FY'
    QUALIFY preference = min(preference) OVER (PARTITION BY as_of, table_name, ticker, fiscal_year)
), yearly AS (
    SELECT as_of, ticker, fiscal_year, max(revenue) AS revenue, max(free_cash_flow) AS cash,
        max(net_debt) AS debt, max(weighted_avg_shares_diluted) AS shares,
        arg_min(reported_currency, list_position(['cashflow', 'income_statement', 'balance_sheet'],
            table_name))
            AS reported_in
    FROM versions
    GROUP BY ALL
), bases AS (
    SELECT x.*, (1 + greatest(-0.05, least(0.15,
        if(x.revenue > 0 AND y.revenue > 0, cbrt(x.revenue / y.revenue) - 1, 0.05)))) / 1.1 AS q
    FROM yearly x LEFT JOIN yearly y
        ON y.as_of = x.as_of AND y.ticker = x.ticker AND y.fiscal_year = x.fiscal_year - 3
    QUALIFY x.fiscal_year = max(x.fiscal_year) OVER (PARTITION BY x.as_of, x.ticker)
)
SELECT as_of, ticker, fiscal_year, current_price,
    if(cash > 0 AND shares > 0 AND reported_in = currency,
        (cash * (q + q^2 + q^3 + q^4 + q^5 + q^5 * 1.025 / 0.075) - debt) / shares, NULL)
            AS intrinsic_value,
    if(intrinsic_value > 0 AND current_price > 0, 1 - current_price / intrinsic_value, NULL)
        AS margin_of_safety
FROM quotes LEFT JOIN bases USING (as_of, ticker)
