-- uses: requested_snapshots
SELECT * EXCLUDE (endpoints_seen, updated_at)
FROM (SELECT ticker FROM index_tickers) LEFT JOIN requested_snapshots USING (ticker)
