SELECT * FROM messages WHERE to_timestamp(date_ns // 1000000000 + 978307200) >= TIMESTAMPTZ '2024-01-30 23:00:00+00'
