-- uses: clean_profiles
SELECT * EXCLUDE (load_ts, preference) FROM clean_profiles
QUALIFY preference = min(preference) OVER (PARTITION BY ticker)
