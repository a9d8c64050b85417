SELECT group_country, count(DISTINCT event_id) AS count FROM messages WHERE mtime >= 1780437600000 AND mtime < 1780459200000 AND group_country IS NOT NULL GROUP BY group_country
