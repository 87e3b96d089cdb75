-- uses: statement_history, statement_ratios, growth_metrics, quality_score
SELECT * EXCLUDE (company_name, sector), count(*) OVER (PARTITION BY ticker) AS years_known
FROM statement_history
JOIN statement_ratios USING (ticker, fiscal_year, period)
JOIN growth_metrics USING (ticker, fiscal_year, period)
JOIN quality_score USING (ticker, fiscal_year, period)
WHERE period = 'FY'
QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY ticker)
