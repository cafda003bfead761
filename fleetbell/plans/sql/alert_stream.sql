-- uses: scheduled_wins
SELECT * FROM scheduled_wins
QUALIFY row_number() OVER (PARTITION BY store_id, message_id ORDER BY poll_at, sender NULLS FIRST) = 1
