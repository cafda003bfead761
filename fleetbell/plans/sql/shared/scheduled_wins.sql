-- uses: match_senders
-- Every half-hourly poll is played out on everything it sees, up to the one after the last arrival or 31 January.
SELECT store_id, message_id, sender, to_timestamp(poll * 1800) AS poll_at
FROM (
    SELECT store_id, message_id, sender, date_ns,
           unnest(generate_series(
               epoch_us(received_at) // 1800000000 + 1,
               least(epoch_us(sent_at) // 1800000000 + 2,
                     (SELECT epoch_us(greatest(max(received_at), '2024-01-31 00:00:00+00')) // 1800000000 + 1
                      FROM messages)))) AS poll
    FROM match_senders
    WHERE date_ns IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY store_id, sender, poll ORDER BY date_ns DESC, message_id DESC) = 1
