SELECT group_country, count(*) AS count FROM messages WHERE mtime IS NOT NULL AND ((mtime % 86400000 + 86400000) % 86400000) // 3600000 IN (22, 23, 0, 1, 2, 3) AND group_country IS NOT NULL GROUP BY group_country
