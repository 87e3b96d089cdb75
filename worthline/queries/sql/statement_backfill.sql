-- uses: statement_gaps, response_classify, statement_records
WITH answers AS (
    SELECT response_id, ticker, record_count,
        CASE endpoint WHEN 'income' THEN 'income_statement' WHEN 'balance' THEN 'balance_sheet'
            WHEN 'cashflow' THEN 'cashflow' END AS table_name
    FROM response_classify
    JOIN (SELECT DISTINCT response_id, run_ts FROM api_responses) USING (response_id)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, endpoint ORDER BY record_count DESC, run_ts DESC, response_id DESC) = 1
), offered AS (
    SELECT response_id, $text(fiscal_year) AS year, count(*) AS records
    FROM statement_records
    WHERE $code(period) = 'FY'
    GROUP BY ALL
)
SELECT ticker, table_name, fiscal_year, coalesce(records, 0) AS rows_added,
    CASE WHEN records > 0 THEN 'filled' WHEN record_count > 0 THEN 'not_offered' ELSE 'no_data' END
        AS result
FROM statement_gaps LEFT JOIN answers a USING (ticker, table_name)
LEFT JOIN offered o ON o.response_id = a.response_id AND year = printf('%04d', fiscal_year)
