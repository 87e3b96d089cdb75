-- uses: valued_companies
SELECT *,
    row_number() OVER (ORDER BY margin_of_safety DESC, quality_score DESC, ticker) AS overall_rank,
    row_number() OVER (PARTITION BY sector ORDER BY margin_of_safety DESC, quality_score DESC,
        ticker)
        AS sector_rank,
    (margin_of_safety >= 0.25 AND quality_score >= 4 AND is_actively_trading AND NOT is_etf) IS TRUE
        AS qualifies
FROM valued_companies
WHERE margin_of_safety IS NOT NULL
