-- uses: match_senders
WITH wins AS (
    SELECT store_id, message_id, sender, to_timestamp((floor(epoch(sent_at) / 1800) + ahead) * 1800) AS poll_at
    FROM (SELECT *, unnest([1, 2]) AS ahead FROM match_senders WHERE date_ns IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY store_id, sender, poll_at ORDER BY date_ns DESC, message_id DESC) = 1
)
SELECT * FROM wins
QUALIFY row_number() OVER (PARTITION BY store_id, message_id ORDER BY poll_at, sender NULLS FIRST) = 1
