-- uses: company_snapshot
SELECT *
FROM (
    SELECT ticker, COLUMNS(* EXCLUDE (ticker, company_name, sector, industry))::DOUBLE
    FROM company_snapshot
) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (ticker))))
