-- uses: valid_pages, page_members
SELECT list_id, page_members.*, 'Wikipedia' AS source
FROM page_members JOIN (
    SELECT * FROM valid_pages
    QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY fetched_at DESC, page_id DESC) = 1
) USING (page_id)
