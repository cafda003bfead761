-- uses: match_senders
SELECT * FROM match_senders WHERE sent_at >= TIMESTAMPTZ '2024-01-30 23:00:00+00'
