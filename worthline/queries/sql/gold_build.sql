-- uses: valued_companies, reverse_dcf, ranking_table, watchlist
SELECT ticker, v.sector, intrinsic_value, v.reason, implied_growth, v.margin_of_safety,
    overall_rank,
    sector_rank, ticker IN (SELECT ticker FROM watchlist) AS on_watchlist
FROM valued_companies v JOIN reverse_dcf USING (ticker) LEFT JOIN ranking_table USING (ticker)
