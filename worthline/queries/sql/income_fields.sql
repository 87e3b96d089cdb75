-- uses: newest_records, requested_snapshots
SELECT ticker, run_ts, response_id, revenue, gross_profit, operating_income, net_income, eps,
    weighted_avg_shares_diluted, v['weightedAverageShsOut'].whole AS weighted_avg_shares_basic
FROM newest_records JOIN requested_snapshots USING (ticker)
WHERE endpoint = 'income'
