SELECT * FROM messages WHERE is_from_me = 0
