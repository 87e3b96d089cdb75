-- uses: check_structure, page_members
SELECT page_id, row_pos, ticker, company_name,
    count(*) OVER (PARTITION BY page_id, ticker) AS occurrences,
    row_number() OVER (PARTITION BY page_id, ticker ORDER BY row_pos) = 1 AS kept
FROM page_members JOIN check_structure USING (page_id)
WHERE verdict <> 'http_error' AND missing_columns IS NULL AND ticker IS NOT NULL
QUALIFY occurrences > 1
