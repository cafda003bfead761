SELECT * FROM messages WHERE length(text) > 0
