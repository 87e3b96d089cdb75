-- uses: quarter_returns, membership_history
SELECT as_of, bucket, count(*) AS companies, avg(gain) AS mean_return,
    median(gain) AS median_return, count(*) FILTER (gain > 0) AS gainers
FROM quarter_returns r SEMI JOIN membership_history m
    ON m.ticker = r.ticker AND member_from::DATE <= as_of
        AND as_of < coalesce(member_to::DATE, 'infinity')
GROUP BY as_of, bucket
