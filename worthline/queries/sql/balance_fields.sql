-- uses: newest_records, requested_snapshots
SELECT ticker, run_ts, response_id, cash_and_short_term_investments, total_debt, net_debt,
    total_equity, v['totalAssets'].whole AS total_assets
FROM newest_records JOIN requested_snapshots USING (ticker)
WHERE endpoint = 'balance'
