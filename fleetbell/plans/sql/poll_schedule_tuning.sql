-- uses: match_senders
WITH periods AS (
    SELECT unnest([5, 15, 30, 60]) AS period_minutes
), polled AS (
    SELECT period_minutes, store_id, message_id, sent_at, received_at,
           to_timestamp((epoch_us(received_at) // 60000000 // period_minutes + 1) * period_minutes * 60) AS poll_at,
           max([date_ns, message_id]) OVER (PARTITION BY period_minutes, store_id, sender ORDER BY poll_at)
               > [date_ns, message_id] AS beaten
    FROM (SELECT *, unnest((SELECT list(period_minutes) FROM periods)) AS period_minutes FROM match_senders)
    WHERE date_ns IS NOT NULL
), judged AS (
    SELECT period_minutes, store_id, message_id, bool_and(beaten) AS beaten,
           (epoch_us(poll_at) - epoch_us(sent_at)) / 60e6 AS age_minutes,
           (epoch_us(poll_at) - epoch_us(received_at)) / 1e6 AS wait_seconds
    FROM polled GROUP BY ALL
)
SELECT period_minutes, lookback_minutes,
       count(*) FILTER (age_minutes <= lookback_minutes AND NOT beaten) AS alerted,
       count(*) FILTER (age_minutes <= lookback_minutes AND beaten) AS superseded,
       count(*) FILTER (age_minutes > lookback_minutes) AS too_late,
       avg(wait_seconds) FILTER (age_minutes <= lookback_minutes AND NOT beaten) AS mean_wait_seconds
FROM (SELECT *, unnest([30, 60, 360, 1440]) AS lookback_minutes FROM periods) LEFT JOIN judged USING (period_minutes)
GROUP BY period_minutes, lookback_minutes
