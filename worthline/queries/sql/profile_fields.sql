-- uses: newest_records, requested_snapshots
SELECT ticker, run_ts, response_id, company_name, sector, industry, current_price, market_cap,
    v['sharesOutstanding'].whole AS listed_shares
FROM newest_records JOIN requested_snapshots USING (ticker)
WHERE endpoint = 'profile'
