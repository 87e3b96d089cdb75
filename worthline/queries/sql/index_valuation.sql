-- uses: universe_project, valued_companies
SELECT *, 1 - market_value / nullif(intrinsic_value, 0) AS margin_of_safety
FROM (
    SELECT list_id, currency, count(*) AS companies,
        count(*) FILTER (margin_of_safety >= 0.25) AS undervalued,
        sum(current_price::DOUBLE * weighted_avg_shares_diluted) AS market_value,
        sum(greatest(intrinsic_value, 0) * weighted_avg_shares_diluted) AS intrinsic_value
    FROM (SELECT DISTINCT list_id, ticker FROM universe_project)
    JOIN valued_companies USING (ticker)
    WHERE reason IS NULL AND current_price > 0
    GROUP BY list_id, currency
)
