-- The tickers of each hand-kept CSV list, with the number of lines that give each.
WITH files AS (
    SELECT file_id, [
        if(line LIKE '"%', replace(regexp_extract(line, '^"((?:[^"]|"")*)"', 1), '""', '"'),
            split_part(line, ',', 1))
        FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n')
    ] AS fields
    FROM ticker_files
)
SELECT file_id, $ticker(field) AS ticker, count(*) AS line_count
FROM (SELECT file_id, unnest(fields[2:]) AS field FROM files WHERE fields[1] = 'Ticker')
WHERE ticker IS NOT NULL
GROUP BY ALL
