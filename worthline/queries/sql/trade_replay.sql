-- Walks through each company's days one by one, remembering the purchase that is held.
-- uses: quoted_valuations
WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY as_of) AS step,
        CASE
            WHEN NOT is_actively_trading THEN 'inactive'
            WHEN current_price >= intrinsic_value THEN 'value_reached'
            ELSE 'open'
        END AS exit_reason
    FROM quoted_valuations
), walk AS (
    SELECT DISTINCT ticker, 0::BIGINT AS step, NULL::BIGINT AS bought, false AS is_held FROM days
    UNION ALL
    SELECT d.ticker, d.step, CASE WHEN is_held THEN bought WHEN qualifies THEN d.step END,
        if(is_held, exit_reason = 'open', qualifies IS TRUE)
    FROM walk w JOIN days d ON d.ticker = w.ticker AND d.step = w.step + 1
), spells AS (
    SELECT ticker, bought, max(step) AS ended FROM walk GROUP BY ALL
)
SELECT s.ticker, a.as_of AS entry_date, a.current_price AS entry_price,
    a.intrinsic_value AS entry_value, b.as_of AS exit_date, b.current_price AS exit_price,
    b.exit_reason, b.current_price::DOUBLE / a.current_price::DOUBLE - 1 AS trade_return
FROM spells s
JOIN days a ON a.ticker = s.ticker AND a.step = bought
JOIN days b ON b.ticker = s.ticker AND b.step = ended
