-- uses: trade_replay
SELECT date_trunc('quarter', entry_date)::DATE AS entry_quarter, exit_reason, count(*) AS trades,
    count(*) FILTER (trade_return > 0) AS gainers, avg(exit_date - entry_date) AS mean_days_held,
    avg(trade_return) AS mean_return, median(trade_return) AS median_return
FROM trade_replay
GROUP BY ALL
