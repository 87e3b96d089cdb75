-- uses: profile_fields, income_fields
SELECT ticker, listed_shares, weighted_avg_shares_diluted, weighted_avg_shares_basic,
    CASE
        WHEN listed_shares <> 0 THEN listed_shares
        WHEN weighted_avg_shares_diluted <> 0 THEN weighted_avg_shares_diluted
        ELSE weighted_avg_shares_basic
    END AS shares_outstanding
FROM profile_fields FULL JOIN income_fields USING (ticker)
