-- Responses per event, counting only the latest version of each RSVP.
rsvps AS (
    SELECT CASE WHEN json_type(o.j, '$.rsvp_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(o.j, '$.rsvp_id')::VARCHAR AS BIGINT) END AS rsvp_id,
           CASE WHEN json_type(o.j, '$.response') = 'VARCHAR' THEN json_extract_string(o.j, '$.response') END AS response,
           CASE WHEN regexp_full_match(m.event_id, '[0-9]+') THEN TRY_CAST(m.event_id AS BIGINT) END AS event_id,
           m.mtime, m."partition", m."offset"
    FROM messages m JOIN objects o ON m."partition" = o."partition" AND m."offset" = o."offset"
),
latest AS (
    SELECT * FROM rsvps WHERE rsvp_id IS NOT NULL AND event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rsvp_id ORDER BY mtime DESC NULLS LAST, "partition" DESC, "offset" DESC) = 1
)
SELECT event_id, count(*) FILTER (response = 'yes') AS attending, count(*) FILTER (response = 'no') AS declined
FROM latest GROUP BY event_id
