SELECT group_country, make_timestamptz((mtime - ((mtime % 3600000 + 3600000) % 3600000)) * 1000) AS hour_start, count(*) AS count
FROM messages WHERE mtime IS NOT NULL AND group_country IS NOT NULL AND mtime BETWEEN -62135596800000 AND 253402300799999
GROUP BY 1, 2
