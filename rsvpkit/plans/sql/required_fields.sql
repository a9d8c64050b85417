SELECT "partition", "offset", mtime IS NOT NULL AS has_time, group_state IS NOT NULL AS has_state,
       group_city IS NOT NULL AS has_city, (CASE WHEN regexp_full_match(event_id, '[0-9]+') THEN TRY_CAST(event_id AS BIGINT) END) IS NOT NULL AS has_event_id, group_id IS NOT NULL AS has_group_id
FROM messages
