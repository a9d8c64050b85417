SELECT "partition", "offset", event_id AS raw_event_id, CASE WHEN regexp_full_match(event_id, '[0-9]+') THEN TRY_CAST(event_id AS BIGINT) END AS event_id
FROM messages WHERE event_id IS NOT NULL
