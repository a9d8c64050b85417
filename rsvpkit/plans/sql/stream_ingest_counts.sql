SELECT "partition", count(*) AS records, count(*) FILTER (WHERE is_object) AS messages FROM messages GROUP BY "partition"
