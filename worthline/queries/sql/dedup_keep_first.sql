-- uses: universe_project
SELECT * FROM universe_project
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY page_id, row_pos) = 1
