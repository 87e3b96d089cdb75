-- uses: valued_companies
WITH scenarios AS (
    SELECT * EXCLUDE (intrinsic_value), discount_bp / 10000 AS r, terminal_bp / 10000 AS t,
        (1 + growth + growth_shift_bp / 10000) / (1 + r) AS x
    FROM valued_companies, unnest([800, 900, 1000, 1100, 1200]) a(discount_bp),
        unnest([150, 250, 350]) b(terminal_bp), unnest([-200, 0, 200]) c(growth_shift_bp)
    WHERE reason IS NULL
), revalued AS (
    SELECT *, (free_cash_flow * (x + x^2 + x^3 + x^4 + x^5 + x^5 * (1 + t) / (r - t)) - net_debt)
        / weighted_avg_shares_diluted AS intrinsic_value
    FROM scenarios
)
SELECT ticker, discount_bp, terminal_bp, growth_shift_bp, intrinsic_value,
    if(intrinsic_value > 0 AND current_price > 0, 1 - current_price / intrinsic_value, NULL)
        AS margin_of_safety
FROM revalued
