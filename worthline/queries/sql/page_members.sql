-- uses: page_rows
SELECT page_id, row_pos,
    replace(upper(cells[list_position(headers, 'Symbol')]), '.', '-') AS ticker,
    cells[list_position(headers, 'Security')] AS company_name
FROM page_rows
