-- uses: universe_project
SELECT list_id, count(ticker) AS row_count, count(ticker) > 0 AS ok
FROM constituent_pages LEFT JOIN universe_project USING (list_id, page_id)
GROUP BY list_id
