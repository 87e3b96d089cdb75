-- uses: bronze_income
WITH versions AS (
    SELECT * REPLACE (
        $ticker(ticker) AS ticker, $code(period) AS period,
        try_cast(regexp_extract($text(fiscal_year), '^[0-9]{4}$') AS INT) AS fiscal_year
    )
    FROM (SELECT * FROM income_statement UNION ALL BY NAME SELECT * FROM bronze_income)
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, fiscal_year, period
        ORDER BY fmp_fetch_date DESC, load_ts DESC, statement_date DESC, revenue DESC,
            gross_profit DESC, operating_income DESC, net_income DESC, eps DESC) AS preference
    FROM versions
    WHERE ticker IS NOT NULL AND fiscal_year IS NOT NULL AND period IS NOT NULL
), starting AS (
    SELECT * FROM ranked WHERE response_id IS NULL
    QUALIFY preference = min(preference) OVER (PARTITION BY ticker, fiscal_year, period)
)
SELECT ticker, fiscal_year, period, w.revenue, w.net_income, w.eps, w.fmp_fetch_date, w.load_ts,
    CASE
        WHEN s.load_ts IS NULL THEN 'inserted'
        WHEN (w.revenue, w.net_income, w.eps) IS DISTINCT FROM (s.revenue, s.net_income, s.eps)
            THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM ranked w LEFT JOIN starting s USING (ticker, fiscal_year, period)
WHERE w.preference = 1
