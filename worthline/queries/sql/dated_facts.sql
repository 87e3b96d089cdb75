-- Every quote, statement and valuation with its company as that was at the time.
-- uses: point_in_time_earnings, statement_history, valuation_history, profile_change_history
WITH facts AS (
    SELECT 'quote' AS fact_name, ticker, price_date::VARCHAR AS fact_period,
        price_date AS fact_date, price::DOUBLE AS amount
    FROM point_in_time_earnings
    UNION ALL
    SELECT 'statement', ticker, fiscal_year || '-' || period, statement_date, revenue
    FROM statement_history
    UNION ALL
    SELECT 'valuation', ticker, as_of::VARCHAR, as_of, intrinsic_value FROM valuation_history
)
SELECT facts.*, valid_from, company_name, sector
FROM facts LEFT JOIN profile_change_history USING (ticker)
QUALIFY row_number() OVER (
    PARTITION BY fact_name, ticker, fact_period
    ORDER BY if(valid_from <= fact_date, valid_from, NULL) DESC NULLS LAST, valid_from) = 1
