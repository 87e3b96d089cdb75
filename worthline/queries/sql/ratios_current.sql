-- uses: clean_ratios
SELECT * EXCLUDE (fmp_fetch_date, load_ts, preference) FROM clean_ratios
QUALIFY preference = min(preference) OVER (PARTITION BY ticker)
