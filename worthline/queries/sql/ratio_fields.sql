-- uses: newest_records, requested_snapshots
SELECT ticker, run_ts, response_id, pe_ratio, price_to_book AS pb_ratio, price_to_sales AS ps_ratio,
    current_ratio, debt_to_equity, gross_margin, operating_margin, net_margin
FROM newest_records JOIN requested_snapshots USING (ticker)
WHERE endpoint = 'ratios'
