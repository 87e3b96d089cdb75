-- uses: page_grids
SELECT page_id, grid[1] AS headers, unnest(grid[2:]) AS cells,
    generate_subscripts(grid[2:], 1)::INT AS row_pos
FROM page_grids
