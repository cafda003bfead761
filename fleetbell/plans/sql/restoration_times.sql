-- uses: matches
SELECT notice.store_id, notice.message_id, notice.handle_id, clear.message_id AS cleared_by,
       (clear.date_ns - notice.date_ns) // 1000000000 AS outage_seconds
FROM matches notice
LEFT JOIN (SELECT * FROM distinct_messages WHERE is_from_me = 0 AND contains(folded, 'restored')) clear
       ON clear.store_id = notice.store_id AND clear.handle_id = notice.handle_id
      AND [clear.date_ns, clear.message_id] > [notice.date_ns, notice.message_id]
      AND CAST(clear.date_ns AS HUGEINT) - notice.date_ns <= 172800000000000
WHERE notice.date_ns IS NOT NULL AND notice.handle_id != 0 AND NOT contains(notice.folded, 'restored')
QUALIFY row_number() OVER (PARTITION BY notice.store_id, notice.message_id ORDER BY clear.date_ns, clear.message_id) = 1
