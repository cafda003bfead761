-- uses: candidates
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY store_id, sender ORDER BY date_ns DESC, message_id DESC) = 1
