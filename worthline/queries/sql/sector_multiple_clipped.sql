-- uses: profile_current, ratios_current
WITH RECURSIVE passes AS (
    SELECT sector, count(*) AS companies, 0 AS rounds, list(pe_ratio::DOUBLE) AS remaining
    FROM profile_current JOIN ratios_current USING (ticker)
    WHERE sector IS NOT NULL AND pe_ratio > 0
    GROUP BY sector
    UNION ALL
    SELECT sector, companies, rounds + 1, survivors
    FROM (
        SELECT *, [pe FOR pe IN remaining IF abs(pe - mean) <= reach + 1e-12 * mean] AS survivors
        FROM (SELECT *, list_avg(remaining) AS mean,
            3 * list_stddev_pop(remaining) AS reach FROM passes)
    )
    WHERE len(survivors) < len(remaining)
)
SELECT sector, companies, len(remaining) AS kept, rounds, list_avg(remaining) AS mean_pe,
    list_stddev_pop(remaining) AS stddev_pe
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY sector)
