-- uses: check_structure
SELECT page_id, list_id, fetched_at
FROM constituent_pages JOIN check_structure USING (page_id)
WHERE verdict = 'ok'
