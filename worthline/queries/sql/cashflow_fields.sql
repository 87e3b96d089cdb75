-- uses: newest_records, requested_snapshots
SELECT ticker, run_ts, response_id, operating_cash_flow, free_cash_flow, capital_expenditure
FROM newest_records JOIN requested_snapshots USING (ticker)
WHERE endpoint = 'cashflow'
