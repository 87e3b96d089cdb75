-- uses: dedup_keep_first
SELECT ticker, company_name, source FROM dedup_keep_first
