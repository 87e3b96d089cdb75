-- uses: requested_snapshots
SELECT ticker, company_name, current_price, shares_outstanding, revenue, free_cash_flow,
    total_equity,
    pe_ratio, roe, roa, endpoints_seen, updated_at
FROM requested_snapshots
