cities AS (SELECT DISTINCT group_country, group_city FROM messages WHERE group_country IS NOT NULL AND group_city IS NOT NULL)
SELECT r.request_id, c.group_city FROM lookup_requests r JOIN cities c ON r.arg = c.group_country WHERE r.endpoint = 'q2'
