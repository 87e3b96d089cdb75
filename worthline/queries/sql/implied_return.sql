-- Bisection over a wider range than is allowed, so that the root itself shows which side it is on.
-- uses: valued_companies
WITH solved AS (
    SELECT *, list_reduce(
        [0.5 ^ halving FOR halving IN range(1, 50)],
        lambda r, step: if(
            list_sum([((1 + growth) / (1 + r + step)) ^ y FOR y IN range(1, 6)])
                + ((1 + growth) / (1 + r + step)) ^ 5 * 1.025 / (r + step - 0.025)
                >= priced_multiple,
            r + step, r),
        0.026::DOUBLE) AS root
    FROM valued_companies
), judged AS (
    SELECT ticker, root, coalesce(reason, CASE
        WHEN coalesce(current_price, 0) <= 0 THEN 'no_price'
        WHEN root < 0.03 THEN 'below_range'
        WHEN root > 0.5 THEN 'above_range'
    END) AS reason
    FROM solved
)
SELECT ticker, if(reason IS NULL, root, NULL) AS implied_return, reason FROM judged
