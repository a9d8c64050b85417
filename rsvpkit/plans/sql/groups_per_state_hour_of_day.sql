SELECT group_state, coalesce(list_sort(list(group_name) FILTER (WHERE group_name IS NOT NULL)), []::VARCHAR[]) AS group_names
FROM messages WHERE mtime IS NOT NULL AND ((mtime % 86400000 + 86400000) % 86400000) // 3600000 IN (1, 2, 3) AND group_state IS NOT NULL GROUP BY group_state
