SELECT group_state, coalesce(list_sort(list(DISTINCT group_name) FILTER (WHERE group_name IS NOT NULL)), []::VARCHAR[]) AS group_names
FROM messages WHERE mtime >= 1780448400000 AND mtime < 1780459200000 AND group_state IS NOT NULL GROUP BY group_state
