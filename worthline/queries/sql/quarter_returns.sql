-- Each valued company's price return over the quarter after a valuation.
-- uses: valuation_history
SELECT x.as_of, x.ticker, y.current_price / x.current_price - 1 AS gain,
    CASE
        WHEN x.margin_of_safety >= 0.25 THEN 'safe'
        WHEN x.margin_of_safety >= 0 THEN 'fair'
        ELSE 'dear'
    END AS bucket
FROM valuation_history x JOIN valuation_history y
    ON y.ticker = x.ticker AND y.as_of = last_day(x.as_of + INTERVAL 3 MONTHS)
WHERE x.margin_of_safety IS NOT NULL AND y.current_price > 0
