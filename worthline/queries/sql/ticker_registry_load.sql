-- uses: check_structure, page_members, listed_tickers
WITH offers AS (
    SELECT ticker, company_name, 'Wikipedia' AS source, fetched_at, page_id, row_pos
    FROM page_members JOIN check_structure USING (page_id) JOIN constituent_pages USING (page_id)
    WHERE status = 200 AND missing_columns IS NULL
    UNION ALL BY NAME
    SELECT ticker, file_name AS source, file_id
    FROM listed_tickers JOIN ticker_files USING (file_id)
), judged AS (
    SELECT *,
        CASE
            WHEN ticker IS NULL THEN 'null_ticker'
            WHEN len(ticker) > 20 OR len(company_name) > 255 OR len(source) > 100 THEN 'too_long'
            ELSE 'inserted'
        END AS verdict
    FROM offers
)
SELECT ticker, company_name, source, 'kept' AS verdict FROM index_tickers
UNION ALL
SELECT ticker, company_name, source, verdict FROM judged WHERE verdict <> 'inserted'
UNION ALL
SELECT ticker, company_name, source, verdict FROM judged ANTI JOIN index_tickers USING (ticker)
WHERE verdict = 'inserted'
QUALIFY row_number() OVER (
    PARTITION BY ticker ORDER BY file_id NULLS FIRST, fetched_at DESC, page_id DESC, row_pos) = 1
