-- Runs of consecutive messages with one name and start time per event.
events AS (
    SELECT CASE WHEN regexp_full_match(event_id, '[0-9]+') THEN TRY_CAST(event_id AS BIGINT) END AS event_id, event_name, event_time, mtime, "partition", "offset"
    FROM messages WHERE group_id IS NOT NULL AND mtime IS NOT NULL
),
marked AS (
    SELECT *, row_number() OVER w = 1 OR lag(event_name) OVER w IS DISTINCT FROM event_name OR lag(event_time) OVER w IS DISTINCT FROM event_time AS starts
    FROM events WHERE event_id IS NOT NULL WINDOW w AS (PARTITION BY event_id ORDER BY mtime, "partition", "offset")
)
SELECT event_id, row_number() OVER w AS version, event_name, event_time AS "time", mtime AS valid_from, lead(mtime) OVER w AS valid_to
FROM marked WHERE starts WINDOW w AS (PARTITION BY event_id ORDER BY mtime, "partition", "offset")
