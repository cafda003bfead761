-- uses: match_senders
WITH hourly AS (
    SELECT sender, epoch_us(received_at) // 3600000000 AS hour_no, count(DISTINCT store_id) AS stores
    FROM match_senders WHERE sender IS NOT NULL GROUP BY ALL
)
SELECT this.sender, to_timestamp(this.hour_no * 3600) AS hour_start, this.stores,
       coalesce(sum(earlier.stores), 0) / 168 AS baseline
FROM hourly this
LEFT JOIN hourly earlier ON earlier.sender = this.sender AND this.hour_no - earlier.hour_no BETWEEN 1 AND 168
GROUP BY this.sender, this.hour_no, this.stores
HAVING this.stores >= 3 AND this.stores * 168 >= 5 * coalesce(sum(earlier.stores), 0)
