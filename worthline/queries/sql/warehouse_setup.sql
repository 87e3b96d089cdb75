WITH documents AS (
    SELECT 'index_tickers' AS table_name, to_json(t) AS document FROM index_tickers t
    UNION ALL SELECT 'company_profile', to_json(t) FROM company_profile t
    UNION ALL SELECT 'income_statement', to_json(t) FROM income_statement t
    UNION ALL SELECT 'balance_sheet', to_json(t) FROM balance_sheet t
    UNION ALL SELECT 'cashflow', to_json(t) FROM cashflow t
    UNION ALL SELECT 'ratios_ttm', to_json(t) FROM ratios_ttm t
    UNION ALL SELECT 'api_run_log', to_json(t) FROM api_run_log t
), cells AS (
    SELECT table_name, unnest(json_keys(document)) AS column_name,
        generate_subscripts(json_keys(document), 1)::INT AS position,
        unnest(json_type(document, '$.*')) AS kind
    FROM documents
)
SELECT table_name, column_name, position,
    if(table_name = 'api_run_log',
        column_name IN ('log_id', 'run_ts', 'endpoint_name', 'success_flag'),
        column_name IN ('ticker', 'source', 'load_date', 'fmp_fetch_date', 'load_ts')) AS required,
    count(*) AS row_count, count(*) FILTER (kind = 'NULL') AS null_count
FROM cells
GROUP BY ALL
