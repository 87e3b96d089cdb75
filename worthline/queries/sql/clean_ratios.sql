-- Cleaned ratio rows, numbered from the most to the least preferred version.
SELECT *, row_number() OVER (
    ORDER BY fmp_fetch_date DESC, load_ts DESC, pe_ratio DESC, pb_ratio DESC, ps_ratio DESC,
        current_ratio DESC, debt_to_equity DESC, gross_margin DESC, operating_margin DESC,
        net_margin DESC, roe DESC, roa DESC) AS preference
FROM (SELECT * REPLACE ($ticker(ticker) AS ticker) FROM ratios_ttm)
WHERE ticker IS NOT NULL
