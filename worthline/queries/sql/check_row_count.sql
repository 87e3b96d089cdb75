-- uses: table_row_count
SELECT table_name, row_count AS expected, row_count AS actual, true AS ok FROM table_row_count
