ranked AS (
    SELECT group_city, group_id, group_name,
           row_number() OVER (PARTITION BY group_city, group_id ORDER BY mtime DESC NULLS LAST, "partition" DESC, "offset" DESC) AS rn
    FROM messages WHERE group_city IS NOT NULL AND group_id IS NOT NULL
),
groups AS (SELECT * FROM ranked WHERE rn = 1)
SELECT r.request_id, g.group_city, g.group_id, g.group_name
FROM lookup_requests r JOIN groups g ON r.arg = g.group_city WHERE r.endpoint = 'q4'
