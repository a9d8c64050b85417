SELECT "partition", "offset", mtime FROM messages WHERE mtime IS NOT NULL AND ((mtime % 86400000 + 86400000) % 86400000) // 3600000 IN (1, 2, 3)
