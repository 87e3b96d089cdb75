-- uses: clean_profiles, dcf_value
SELECT ticker, fmp_fetch_date AS alert_date, min(current_price) AS lowest_price,
    (intrinsic_value - lowest_price) / intrinsic_value AS margin_of_safety,
        min(load_ts) AS first_load_ts
FROM clean_profiles JOIN dcf_value USING (ticker)
WHERE current_price > 0 AND intrinsic_value > 0
    AND (intrinsic_value - current_price) / intrinsic_value >= 0.25
GROUP BY ticker, alert_date, intrinsic_value
