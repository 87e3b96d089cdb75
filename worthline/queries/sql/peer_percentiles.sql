-- uses: profile_current, ratios_current
SELECT ticker, metric, sector, metric_value,
    count(*) OVER (PARTITION BY metric, sector) AS sector_peers,
    percent_rank() OVER (PARTITION BY metric, sector ORDER BY metric_value) AS sector_percentile,
    percent_rank() OVER (PARTITION BY metric ORDER BY metric_value) AS market_percentile
FROM (SELECT * FROM profile_current JOIN ratios_current USING (ticker))
    UNPIVOT (metric_value FOR metric IN (pe_ratio, pb_ratio, ps_ratio, roe, net_margin))
WHERE sector IS NOT NULL AND (metric_value > 0 OR metric IN ('roe', 'net_margin'))
