-- The JSON answer to every distinct lookup; ids are compared as numbers, other arguments exactly.
event_rows AS (
    SELECT group_id, CASE WHEN regexp_full_match(event_id, '[0-9]+') THEN TRY_CAST(event_id AS BIGINT) END AS event_id, event_name, event_time AS "time", group_name, group_country, group_city,
           coalesce(topic_names, []::VARCHAR[]) AS group_topics, mtime, "partition", "offset"
    FROM messages
),
events AS (SELECT * FROM event_rows WHERE group_id IS NOT NULL AND event_id IS NOT NULL),
by_id AS (
    SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY mtime DESC NULLS LAST, "partition" DESC, "offset" DESC) = 1
),
by_group AS (
    SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY group_id, event_id ORDER BY mtime DESC NULLS LAST, "partition" DESC, "offset" DESC) = 1
),
groups AS (
    SELECT group_city, group_id, group_name FROM messages WHERE group_city IS NOT NULL AND group_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY group_city, group_id ORDER BY mtime DESC NULLS LAST, "partition" DESC, "offset" DESC) = 1
),
cities AS (SELECT DISTINCT group_country, group_city FROM messages WHERE group_country IS NOT NULL AND group_city IS NOT NULL),
asked AS (
    SELECT endpoint, CASE WHEN endpoint <> 'q1' THEN arg END AS arg, count(*) AS requests,
           CASE WHEN regexp_full_match(any_value(CASE WHEN endpoint <> 'q1' THEN arg END), '[0-9]+') THEN TRY_CAST(any_value(arg) AS BIGINT) END AS id
    FROM lookup_requests WHERE endpoint IN ('q1', 'q2', 'q3', 'q4', 'q5') GROUP BY ALL
)
SELECT endpoint, arg, requests, coalesce(CASE endpoint
    WHEN 'q1' THEN (SELECT to_json(list(group_country ORDER BY group_country)) FROM (SELECT DISTINCT group_country FROM cities))
    WHEN 'q2' THEN (SELECT to_json(list(group_city ORDER BY group_city)) FROM cities c WHERE c.group_country = a.arg)
    WHEN 'q3' THEN (SELECT to_json(list({'event_id': event_id, 'event_name': event_name, 'time': "time", 'group_name': group_name, 'group_country': group_country, 'group_city': group_city, 'group_topics': group_topics})) FROM by_id e WHERE e.event_id = a.id)
    WHEN 'q4' THEN (SELECT to_json(list({'group_city': group_city, 'group_id': group_id, 'group_name': group_name} ORDER BY group_id)) FROM groups g WHERE g.group_city = a.arg)
    WHEN 'q5' THEN (SELECT to_json(list({'group_id': group_id, 'event_id': event_id, 'event_name': event_name, 'time': "time", 'group_name': group_name, 'group_country': group_country, 'group_city': group_city, 'group_topics': group_topics} ORDER BY event_id)) FROM by_group e WHERE e.group_id = a.id)
END::VARCHAR, '[]') AS answer
FROM asked a
