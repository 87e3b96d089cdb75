-- uses: profile_current, latest_years
SELECT *, greatest(-0.05, least(0.15, coalesce(revenue_cagr3, 0.05))) AS growth,
    CASE
        WHEN list_count([free_cash_flow, net_debt, weighted_avg_shares_diluted]) < 3
            OR reported_currency IS NULL OR currency IS NULL THEN 'missing_input'
        WHEN free_cash_flow <= 0 THEN 'fcf_not_positive'
        WHEN weighted_avg_shares_diluted <= 0 THEN 'shares_not_positive'
        WHEN reported_currency <> currency THEN 'currency_mismatch'
    END AS reason,
    (1 + growth) / 1.1 AS q,
    if(reason IS NULL, free_cash_flow * (q + q^2 + q^3 + q^4 + q^5 + q^5 * 1.025 / 0.075), NULL)
        AS enterprise_value,
    (enterprise_value - net_debt) / weighted_avg_shares_diluted AS intrinsic_value,
    if(intrinsic_value > 0 AND current_price > 0, 1 - current_price / intrinsic_value, NULL)
        AS margin_of_safety,
    (current_price::DOUBLE * weighted_avg_shares_diluted + net_debt) / nullif(free_cash_flow, 0)
        AS priced_multiple
FROM profile_current LEFT JOIN latest_years USING (ticker)
