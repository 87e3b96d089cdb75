-- uses: ratios_current, latest_years
SELECT *, abs(provider_value - statement_value) > 0.1 * abs(statement_value) AS disagrees
FROM (
    SELECT ticker,
        unnest(['gross_margin', 'operating_margin', 'net_margin', 'debt_to_equity', 'roe', 'roa'])
            AS metric,
        fiscal_year,
        unnest([gross_margin, operating_margin, net_margin, debt_to_equity, roe, roa])
            AS provider_value,
        unnest([stmt_gross_margin, stmt_operating_margin, stmt_net_margin, stmt_debt_to_equity,
            stmt_roe, stmt_roa]) AS statement_value
    FROM ratios_current JOIN latest_years USING (ticker)
)
WHERE provider_value IS NOT NULL AND statement_value IS NOT NULL
