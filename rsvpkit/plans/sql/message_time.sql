SELECT "partition", "offset", mtime,
       strftime(make_timestamp(mtime * 1000), '%Y-%m-%d %H:%M:%S.%g') AS local_time,
       CAST(((mtime % 86400000 + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour
FROM messages WHERE mtime BETWEEN -62135596800000 AND 253402300799999
