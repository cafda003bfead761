-- uses: matches
WITH notices AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY store_id, handle_id ORDER BY date_ns, message_id)
                        + INTERVAL 2 HOURS AS opens
    FROM matches
    WHERE handle_id != 0 AND sent_at BETWEEN received_at - INTERVAL 1 HOUR AND received_at
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY store_id, handle_id ORDER BY date_ns, message_id) AS episode
    FROM notices
)
SELECT store_id, handle_id, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS notices,
       last(message_id ORDER BY date_ns, message_id) AS last_message_id
FROM numbered
GROUP BY store_id, handle_id, episode
