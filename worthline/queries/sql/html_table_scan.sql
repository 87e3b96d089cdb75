-- uses: page_rows
SELECT page_id, row_pos, col_pos::INT AS col_pos, headers[col_pos] AS header, cells[col_pos] AS cell
FROM (SELECT *, generate_subscripts(headers, 1) AS col_pos FROM page_rows)
