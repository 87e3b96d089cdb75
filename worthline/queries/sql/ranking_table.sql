-- uses: ranked_companies
SELECT ticker, sector, margin_of_safety, quality_score, overall_rank,
    sector_rank FROM ranked_companies
