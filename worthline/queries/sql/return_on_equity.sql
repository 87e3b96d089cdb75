-- uses: income_fields, balance_fields
SELECT ticker, net_income, total_equity, net_income / nullif(total_equity, 0) AS roe
FROM income_fields FULL JOIN balance_fields USING (ticker)
