-- uses: statement_history
WITH yearly AS (FROM statement_history WHERE period = 'FY'),
good AS (
    SELECT x.ticker, x.fiscal_year,
        x.fiscal_year - row_number() OVER (PARTITION BY x.ticker ORDER BY x.fiscal_year) AS run
    FROM yearly x JOIN yearly y ON y.ticker = x.ticker AND y.fiscal_year = x.fiscal_year - 1
    WHERE x.free_cash_flow > 0 AND x.revenue > y.revenue
), runs AS (
    SELECT ticker, count(*) AS size, max(fiscal_year) AS last_year FROM good GROUP BY ticker, run
)
SELECT ticker, latest_year, coalesce(sum(size), 0)::INT AS good_years,
    coalesce(max(size), 0)::INT AS longest_streak,
    coalesce(max(size) FILTER (last_year = latest_year), 0)::INT AS current_streak
FROM (SELECT ticker, max(fiscal_year) AS latest_year FROM yearly GROUP BY ticker)
LEFT JOIN runs USING (ticker)
GROUP BY ticker, latest_year
