event_rows AS (
    SELECT group_id, CASE WHEN regexp_full_match(event_id, '[0-9]+') THEN TRY_CAST(event_id AS BIGINT) END AS event_id, event_name, event_time AS "time", group_name, group_country, group_city,
           coalesce(topic_names, []::VARCHAR[]) AS group_topics, mtime, "partition", "offset"
    FROM messages
),
events AS (SELECT * FROM event_rows WHERE group_id IS NOT NULL AND event_id IS NOT NULL),
candidates AS (
    SELECT group_id, event_id, event_name, "time", group_name, group_country, group_city, group_topics, mtime,
           false AS from_log, NULL::INTEGER AS "partition", NULL::BIGINT AS "offset"
    FROM event_store
    UNION ALL
    SELECT group_id, event_id, event_name, "time", group_name, group_country, group_city, group_topics, mtime,
           true, "partition", "offset"
    FROM events
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY group_id, event_id
                                 ORDER BY mtime DESC NULLS LAST, from_log DESC, "partition" DESC NULLS LAST, "offset" DESC NULLS LAST) AS rn
    FROM candidates
)
SELECT group_id, event_id, event_name, "time", group_name, group_country, group_city, group_topics, mtime FROM ranked WHERE rn = 1
