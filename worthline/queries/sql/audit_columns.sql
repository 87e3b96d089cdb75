-- uses: ticker_universe_load
SELECT *
FROM ticker_universe_load,
    (SELECT max(fetched_at)::DATE AS load_date, max(fetched_at) AS load_ts FROM constituent_pages)
