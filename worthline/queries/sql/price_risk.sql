-- uses: daily_prices
SELECT ticker, count(*) AS observations,
    arg_max(price, price_date) / arg_min(price, price_date) - 1 AS total_return,
    max(1 - price / peak) AS max_drawdown,
    sqrt(365 * sum(ln(price / previous) ** 2) / (max(price_date) - min(price_date))) AS volatility
FROM (
    SELECT *, max(price) OVER series AS peak, lag(price) OVER series AS previous
    FROM daily_prices
    WINDOW series AS (PARTITION BY ticker ORDER BY price_date)
)
GROUP BY ticker
HAVING count(*) >= 2
