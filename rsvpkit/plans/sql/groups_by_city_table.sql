ranked AS (
    SELECT group_city, group_id, group_name,
           row_number() OVER (PARTITION BY group_city, group_id ORDER BY mtime DESC NULLS LAST, "partition" DESC, "offset" DESC) AS rn
    FROM messages WHERE group_city IS NOT NULL AND group_id IS NOT NULL
)
SELECT group_city, group_id, group_name FROM ranked WHERE rn = 1
