SELECT "partition", count(*) AS records, count(*) FILTER (WHERE is_object) AS messages,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM messages GROUP BY "partition"
