-- The ten most similar groups by shared attendees, by comparing all groups of each member.
attends AS (
    SELECT DISTINCT TRY_CAST(json_extract(o.j, '$.member.member_id')::VARCHAR AS BIGINT) AS member_id, m.group_id
    FROM messages m JOIN objects o ON m."partition" = o."partition" AND m."offset" = o."offset"
    WHERE json_type(o.j, '$.response') = 'VARCHAR' AND json_extract_string(o.j, '$.response') = 'yes' AND m.group_id IS NOT NULL
      AND json_type(o.j, '$.member.member_id') IN ('BIGINT', 'UBIGINT')
),
sizes AS (SELECT group_id, count(*) AS n FROM attends GROUP BY group_id),
pairs AS (
    SELECT a.group_id AS g, b.group_id AS r, count(*) AS shared FROM attends a JOIN attends b ON a.member_id = b.member_id AND a.group_id <> b.group_id
    WHERE a.member_id IS NOT NULL GROUP BY ALL
),
scored AS (SELECT g, r, shared, shared::DOUBLE / (x.n + y.n - shared) AS similarity FROM pairs JOIN sizes x ON x.group_id = g JOIN sizes y ON y.group_id = r),
ranked AS (SELECT *, row_number() OVER (PARTITION BY g ORDER BY similarity DESC, r) AS place FROM scored)
SELECT g AS group_id, r AS related_group_id, shared AS shared_members, similarity, place AS rank FROM ranked WHERE place <= 10
