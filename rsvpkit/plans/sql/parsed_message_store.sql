SELECT "partition", "offset", mtime, event_id, event_name, event_time, group_id, group_name, group_city, group_country, group_state, topic_names,
       CASE WHEN mtime BETWEEN -62135596800000 AND 253402300799999 THEN CAST(make_timestamp(mtime * 1000) AS DATE) END AS message_date
FROM messages
