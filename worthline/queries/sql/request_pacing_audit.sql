WITH gaps AS (
    SELECT run_ts, epoch_us(run_ts) - lag(epoch_us(run_ts)) OVER (ORDER BY run_ts, log_id) AS gap
    FROM api_run_log
), per_minute AS (
    SELECT date_trunc('minute', run_ts) AS began, count(*) AS sent,
        count(*) FILTER (gap < 250000) AS early
    FROM gaps
    GROUP BY began
)
SELECT began::DATE AS run_date, sum(sent)::BIGINT AS requests, sum(early)::BIGINT AS too_soon,
    max(sent) AS peak_per_minute, first(began ORDER BY sent DESC, began) AS peak_minute
FROM per_minute
GROUP BY run_date
