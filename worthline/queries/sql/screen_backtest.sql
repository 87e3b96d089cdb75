-- uses: quarter_returns
SELECT as_of, bucket, count(*) AS companies, avg(gain) AS mean_return,
    median(gain) AS median_return, count(*) FILTER (gain > 0) AS gainers
FROM quarter_returns
GROUP BY as_of, bucket
