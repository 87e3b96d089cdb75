-- uses: page_grids, page_members
WITH counted AS (
    SELECT page_id, count(*) AS data_rows, count(*) - count(ticker) AS null_tickers,
        bool_or(length(ticker) > 20 OR length(company_name) > 255) AS too_long
    FROM page_members
    GROUP BY page_id
), described AS (
    SELECT page_id, status, grid, too_long, coalesce(data_rows, 0) AS data_rows,
        nullif(array_to_string(
            [name FOR name IN ['Security', 'Symbol'] IF list_contains(grid[1], name) IS NOT TRUE],
            ','
        ), '') AS missing_columns,
        if(list_contains(grid[1], 'Symbol'), coalesce(null_tickers, 0), 0) AS null_tickers
    FROM page_grids LEFT JOIN counted USING (page_id)
)
SELECT page_id,
    CASE
        WHEN status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN grid IS NULL THEN 'no_table'
        WHEN missing_columns IS NOT NULL THEN 'missing_columns'
        WHEN data_rows = 0 THEN 'no_rows'
        WHEN null_tickers > 0 THEN 'null_ticker'
        WHEN too_long THEN 'too_long'
        ELSE 'ok'
    END AS verdict,
    missing_columns, data_rows, null_tickers
FROM described
