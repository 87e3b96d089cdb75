-- Newton's method on q = (1 + g) / 1.1, in which the value is a convex polynomial.
-- uses: valued_companies
WITH solved AS (
    SELECT *, CASE WHEN priced_multiple > 0 THEN 1.1 * list_reduce(
        range(200)::DOUBLE[],
        lambda x, step: x - (x + x^2 + x^3 + x^4 + x^5 * 1.1 / 0.075 - priced_multiple)
            / (1 + 2 * x + 3 * x^2 + 4 * x^3 + 5 * x^4 * 1.1 / 0.075),
        1 + priced_multiple ^ 0.2) - 1 ELSE -1 END AS root
    FROM valued_companies
), judged AS (
    SELECT ticker, root, growth, coalesce(reason, CASE
        WHEN coalesce(current_price, 0) <= 0 THEN 'no_price'
        WHEN root < -0.5 THEN 'below_range'
        WHEN root > 1 THEN 'above_range'
    END) AS reason
    FROM solved
)
SELECT ticker, if(reason IS NULL, root, NULL) AS implied_growth,
    implied_growth - growth AS growth_gap, reason
FROM judged
