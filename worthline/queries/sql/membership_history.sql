-- uses: valid_pages, page_members
WITH fetches AS (
    SELECT *, row_number() OVER by_time AS place, lead(fetched_at) OVER by_time AS next_at
    FROM (SELECT list_id, fetched_at, max(page_id) AS page_id FROM valid_pages GROUP BY ALL)
    WINDOW by_time AS (PARTITION BY list_id ORDER BY fetched_at)
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY list_id, ticker ORDER BY place) AS run
    FROM fetches JOIN (SELECT DISTINCT page_id, ticker FROM page_members) USING (page_id)
)
SELECT list_id, ticker, min(fetched_at) AS member_from, last(next_at ORDER BY place) AS member_to,
    count(*) AS page_count
FROM runs
GROUP BY list_id, ticker, run
