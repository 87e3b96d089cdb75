-- uses: income_fields, balance_fields
SELECT ticker, net_income, total_assets, net_income / nullif(total_assets, 0) AS roa
FROM income_fields FULL JOIN balance_fields USING (ticker)
