-- uses: scheduled_wins
SELECT store_id, message_id, to_timestamp((epoch_us(received_at) // 1800000000 + 1) * 1800) AS first_poll,
       CASE WHEN date_ns IS NULL THEN 'no_date'
            WHEN sent_at < first_poll - INTERVAL 1 HOUR THEN 'too_late'
            ELSE 'superseded' END AS reason
FROM matches ANTI JOIN scheduled_wins USING (store_id, message_id)
