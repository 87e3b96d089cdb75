-- uses: ticker_universe_load
SELECT ticker,
    if(n.source IS NULL, o.company_name, n.company_name) AS company_name,
    o.company_name AS previous_name,
    CASE
        WHEN o.source IS NULL THEN 'added'
        WHEN n.source IS NULL THEN 'departed'
        WHEN o.company_name IS DISTINCT FROM n.company_name THEN 'renamed'
        ELSE 'kept'
    END AS action,
    n.source IS NOT NULL AS is_member
FROM index_tickers o FULL JOIN ticker_universe_load n USING (ticker)
