SELECT "partition", "offset", mtime FROM messages WHERE mtime >= 1780437600000 AND mtime < 1780459200000
