-- Parsed messages of the log, one row per record (DuckDB).  Shared by the
-- reference queries of this folder, which read it as the CTE "messages".
records AS (
    SELECT "partition", "offset", "timestamp", value IS NULL AS is_null,
           CASE WHEN value IS NOT NULL THEN decode(value) END AS raw
    FROM rsvp_log
),
texts AS (
    SELECT *,
           CASE WHEN raw LIKE '"%"' AND length(raw) >= 2 AND json_valid(raw)
                THEN CASE WHEN json_type(raw::JSON) = 'VARCHAR' THEN json_extract_string(raw, '$') ELSE raw END
                ELSE raw END AS text
    FROM records
),
checked AS (
    SELECT *,
           coalesce(json_valid(text), false) AS is_json,
           CASE WHEN json_valid(text) THEN json_type(text::JSON) = 'OBJECT' ELSE false END AS is_object
    FROM texts
),
objects AS (
    SELECT *, CASE WHEN is_object THEN text::JSON END AS j FROM checked
),
messages AS (
    SELECT "partition", "offset", "timestamp", is_null, text, is_json, is_object,
        CASE WHEN json_type(j, '$.mtime') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(j, '$.mtime')::VARCHAR AS BIGINT) END AS mtime,
        CASE json_type(j, '$.event.event_id')
             WHEN 'VARCHAR' THEN json_extract_string(j, '$.event.event_id')
             WHEN 'BIGINT' THEN json_extract(j, '$.event.event_id')::VARCHAR
             WHEN 'UBIGINT' THEN json_extract(j, '$.event.event_id')::VARCHAR END AS event_id,
        CASE WHEN json_type(j, '$.event.event_name') = 'VARCHAR' THEN json_extract_string(j, '$.event.event_name') END AS event_name,
        CASE WHEN json_type(j, '$.event.time') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(j, '$.event.time')::VARCHAR AS BIGINT) END AS event_time,
        CASE WHEN json_type(j, '$.group.group_id') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(j, '$.group.group_id')::VARCHAR AS BIGINT) END AS group_id,
        CASE WHEN json_type(j, '$.group.group_name') = 'VARCHAR' THEN json_extract_string(j, '$.group.group_name') END AS group_name,
        CASE WHEN json_type(j, '$.group.group_city') = 'VARCHAR' THEN json_extract_string(j, '$.group.group_city') END AS group_city,
        CASE WHEN json_type(j, '$.group.group_country') = 'VARCHAR' THEN json_extract_string(j, '$.group.group_country') END AS group_country,
        CASE WHEN json_type(j, '$.group.group_state') = 'VARCHAR' THEN json_extract_string(j, '$.group.group_state') END AS group_state,
        CASE WHEN json_type(j, '$.group.group_topics') = 'ARRAY'
             THEN list_transform(json_extract(j, '$.group.group_topics[*]'),
                  lambda e: CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.topic_name') = 'VARCHAR'
                            THEN json_extract_string(e, '$.topic_name') END) END AS topic_names,
        CASE WHEN is_object AND (
                 (json_type(j, '$.mtime') IS NOT NULL AND json_type(j, '$.mtime') NOT IN ('BIGINT', 'UBIGINT', 'NULL'))
              OR (json_type(j, '$.event') IS NOT NULL AND json_type(j, '$.event') NOT IN ('OBJECT', 'NULL'))
              OR (json_type(j, '$.group') IS NOT NULL AND json_type(j, '$.group') NOT IN ('OBJECT', 'NULL'))
              OR (json_type(j, '$.event.time') IS NOT NULL AND json_type(j, '$.event.time') NOT IN ('BIGINT', 'UBIGINT', 'NULL'))
              OR (json_type(j, '$.group.group_id') IS NOT NULL AND json_type(j, '$.group.group_id') NOT IN ('BIGINT', 'UBIGINT', 'NULL'))
              OR (json_type(j, '$.group.group_topics') IS NOT NULL AND json_type(j, '$.group.group_topics') NOT IN ('ARRAY', 'NULL'))
              OR (json_type(j, '$.event.event_id') IS NOT NULL AND json_type(j, '$.event.event_id') IN ('OBJECT', 'ARRAY', 'BOOLEAN'))
              OR (json_type(j, '$.event.event_name') IS NOT NULL AND json_type(j, '$.event.event_name') IN ('OBJECT', 'ARRAY', 'BOOLEAN'))
              OR (json_type(j, '$.group.group_name') IS NOT NULL AND json_type(j, '$.group.group_name') IN ('OBJECT', 'ARRAY', 'BOOLEAN'))
              OR (json_type(j, '$.group.group_city') IS NOT NULL AND json_type(j, '$.group.group_city') IN ('OBJECT', 'ARRAY', 'BOOLEAN'))
              OR (json_type(j, '$.group.group_country') IS NOT NULL AND json_type(j, '$.group.group_country') IN ('OBJECT', 'ARRAY', 'BOOLEAN'))
              OR (json_type(j, '$.group.group_state') IS NOT NULL AND json_type(j, '$.group.group_state') IN ('OBJECT', 'ARRAY', 'BOOLEAN'))
             ) THEN true ELSE false END AS bad_field
    FROM objects
)
