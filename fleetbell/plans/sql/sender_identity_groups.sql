-- uses: message_senders
WITH RECURSIVE evidence AS (
    SELECT DISTINCT uncanonicalized_id AS one, chat_identifier AS other
    FROM (SELECT * FROM message_senders QUALIFY count(chat_id) OVER (PARTITION BY store_id, message_id) = 1)
    JOIN distinct_messages USING (store_id, message_id)
    JOIN handles USING (store_id, handle_id)
    WHERE is_from_me = 0 AND uncanonicalized_id != '' AND chat_identifier != ''
      AND NOT starts_with(chat_identifier, 'chat')
), edges AS (
    SELECT one, other FROM evidence UNION SELECT other, one FROM evidence
), reached(address, origin) AS (
    SELECT one, one FROM edges
    UNION
    SELECT other, origin FROM reached JOIN edges ON one = address WHERE origin < other
)
SELECT address, min(origin) AS group_address, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY address
