-- uses: scheduled_wins
SELECT * FROM scheduled_wins ANTI JOIN ledger USING (store_id, message_id)
WHERE poll_at BETWEEN TIMESTAMPTZ '2024-01-30 00:30:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY store_id, message_id ORDER BY poll_at, sender NULLS FIRST) = 1
