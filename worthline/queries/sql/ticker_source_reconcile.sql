-- uses: listed_tickers
WITH seen AS (
    SELECT ticker, 'files' AS place FROM listed_tickers
    UNION SELECT $ticker(ticker), 'universe' FROM index_tickers
    UNION SELECT $ticker(ticker), 'profiles' FROM company_profile
)
SELECT ticker, bool_or(place = 'files') AS in_files, bool_or(place = 'universe') AS in_universe,
    bool_or(place = 'profiles') AS in_profiles
FROM seen
WHERE ticker IS NOT NULL
GROUP BY ticker
HAVING count(*) < 3
