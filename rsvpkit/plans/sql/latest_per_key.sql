numbered AS (SELECT CASE WHEN regexp_full_match(event_id, '[0-9]+') THEN TRY_CAST(event_id AS BIGINT) END AS event_id, "partition", "offset", mtime FROM messages),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY mtime DESC NULLS LAST, "partition" DESC, "offset" DESC) AS rn
    FROM numbered WHERE event_id IS NOT NULL
)
SELECT event_id, "partition", "offset", mtime FROM ranked WHERE rn = 1
