-- The first record, if any, of the newest response per ticker and endpoint.
-- uses: decoded_responses, typed_records
SELECT r.ticker, r.endpoint, r.response_id, r.run_ts, v
FROM decoded_responses r LEFT JOIN typed_records t ON t.response_id = r.response_id
    AND record_pos = 1
WHERE r.endpoint IN ('profile', 'income', 'balance', 'cashflow', 'ratios')
QUALIFY row_number() OVER (PARTITION BY r.ticker, r.endpoint ORDER BY run_ts DESC,
    r.response_id DESC) = 1
