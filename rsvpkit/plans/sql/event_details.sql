event_rows AS (
    SELECT group_id, CASE WHEN regexp_full_match(event_id, '[0-9]+') THEN TRY_CAST(event_id AS BIGINT) END AS event_id, event_name, event_time AS "time", group_name, group_country, group_city,
           coalesce(topic_names, []::VARCHAR[]) AS group_topics, mtime, "partition", "offset"
    FROM messages
),
events AS (SELECT * FROM event_rows WHERE group_id IS NOT NULL AND event_id IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY mtime DESC NULLS LAST, "partition" DESC, "offset" DESC) AS rn FROM events),
by_id AS (SELECT * FROM ranked WHERE rn = 1)
SELECT r.request_id, e.event_id, e.event_name, e."time", e.group_name, e.group_country, e.group_city, e.group_topics
FROM lookup_requests r JOIN by_id e ON (CASE WHEN regexp_full_match(r.arg, '[0-9]+') THEN TRY_CAST(r.arg AS BIGINT) END) = e.event_id WHERE r.endpoint = 'q3'
