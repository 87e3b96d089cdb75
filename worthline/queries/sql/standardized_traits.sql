-- The points among which peers are found and clusters are formed.
-- uses: ratios_current
WITH clamped AS (
    SELECT ticker, greatest(-1, least(1, gross_margin::DOUBLE)) AS gross_margin,
        greatest(-1, least(1, net_margin::DOUBLE)) AS net_margin,
        greatest(-1, least(1, roa::DOUBLE)) AS roa,
        greatest(0, least(5, debt_to_equity::DOUBLE)) AS debt_to_equity
    FROM ratios_current
    WHERE list_count([gross_margin, net_margin, roa, debt_to_equity]) = 4
)
SELECT ticker,
    (COLUMNS(* EXCLUDE ticker) - avg(COLUMNS(* EXCLUDE ticker)) OVER ())
        / stddev_pop(COLUMNS(* EXCLUDE ticker)) OVER ()
FROM clamped
