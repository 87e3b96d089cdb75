-- uses: typed_records, bronze_income, bronze_balance
WITH income AS (
    SELECT ticker, fmp_fetch_date, net_income::HUGEINT AS n FROM bronze_income WHERE record_pos = 1
    QUALIFY row_number() OVER (
        PARTITION BY ticker, fmp_fetch_date ORDER BY load_ts DESC, response_id DESC) = 1
), balance AS (
    SELECT ticker, fmp_fetch_date, [total_equity, total_assets]::HUGEINT[] AS divisors
    FROM bronze_balance WHERE record_pos = 1
    QUALIFY row_number() OVER (
        PARTITION BY ticker, fmp_fetch_date ORDER BY load_ts DESC, response_id DESC) = 1
), quotients AS (
    SELECT ticker, fmp_fetch_date, [
        try_cast(
            (sign(n) * sign(d) * ((2000000 * abs(n) + abs(d)) // nullif(2 * abs(d),
                0)))::DECIMAL(30, 0)
                * 0.000001 AS DECIMAL(18, 6))
        FOR d IN divisors
    ] AS quotient
    FROM income JOIN balance USING (ticker, fmp_fetch_date)
)
SELECT response_id, ticker,
    v['priceToEarningsRatioTTM'].ratio AS pe_ratio, v['priceToBookRatioTTM'].ratio AS pb_ratio,
    v['priceToSalesRatioTTM'].ratio AS ps_ratio, v['currentRatioTTM'].ratio AS current_ratio,
    v['debtToEquityRatioTTM'].ratio AS debt_to_equity,
    v['grossProfitMarginTTM'].ratio AS gross_margin,
    v['operatingProfitMarginTTM'].ratio AS operating_margin,
    v['netProfitMarginTTM'].ratio AS net_margin,
    quotient[1] AS roe, quotient[2] AS roa, fmp_fetch_date, load_ts
FROM typed_records LEFT JOIN quotients USING (ticker, fmp_fetch_date)
WHERE endpoint = 'ratios' AND record_pos = 1
