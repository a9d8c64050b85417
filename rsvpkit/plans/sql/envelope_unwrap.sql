SELECT "partition", "offset", text FROM messages
