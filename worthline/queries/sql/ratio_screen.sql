-- uses: profile_current, ratios_current
SELECT ticker, sector, (5 - len(failed))::INT AS tests_passed, failed[1] AS first_failed,
    len(failed) = 0 AS passes
FROM (
    SELECT ticker, sector, [name FOR name IN [
        if(pe_ratio > 0 AND pe_ratio <= 20, NULL, 'pe_ratio'),
        if(pb_ratio > 0 AND pb_ratio <= 3, NULL, 'pb_ratio'),
        if(current_ratio >= 1, NULL, 'current_ratio'),
        if(debt_to_equity BETWEEN 0 AND 1, NULL, 'debt_to_equity'),
        if(roe >= 0.1, NULL, 'roe')
    ] IF name IS NOT NULL] AS failed
    FROM profile_current LEFT JOIN ratios_current USING (ticker)
    WHERE is_actively_trading AND NOT is_etf
)
