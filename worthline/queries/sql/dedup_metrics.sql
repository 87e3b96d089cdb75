-- uses: data_rows
WITH implied_keys AS (
    SELECT table_name, count(*) AS copies, count(DISTINCT r) AS versions,
        count(DISTINCT json_merge_patch(to_json(r), '{"load_ts": null}')) AS contents
    FROM data_rows r
    GROUP BY table_name, ticker, fmp_fetch_date, fiscal_year, period
)
SELECT table_name, sum(copies)::BIGINT AS rows_before, sum(versions)::BIGINT AS distinct_rows,
    count(*) AS rows_after, sum(copies - 1)::BIGINT AS removed,
    count(*) FILTER (contents > 1) AS conflicting_keys
FROM implied_keys
GROUP BY table_name
