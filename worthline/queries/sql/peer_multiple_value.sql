-- uses: profile_current, ratios_current
WITH grouped AS (
    SELECT *, count(industry) OVER by_industry AS industry_peers,
        count(*) OVER by_sector AS sector_peers,
        median(pe_ratio::DOUBLE) OVER by_industry AS industry_pe,
        median(pe_ratio::DOUBLE) OVER by_sector AS sector_pe
    FROM profile_current JOIN ratios_current USING (ticker)
    WHERE sector IS NOT NULL AND current_price > 0 AND pe_ratio > 0
    WINDOW by_industry AS (PARTITION BY sector, industry), by_sector AS (PARTITION BY sector)
)
SELECT ticker, if(industry_peers >= 5, 'industry', 'sector') AS peer_level,
    if(industry_peers >= 5, industry_peers, sector_peers) AS peers,
    if(industry_peers >= 5, industry_pe, sector_pe) AS median_pe,
    current_price * median_pe / pe_ratio AS peer_value
FROM grouped
