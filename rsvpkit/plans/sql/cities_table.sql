SELECT DISTINCT group_country, group_city FROM messages
WHERE group_country IS NOT NULL AND group_city IS NOT NULL
