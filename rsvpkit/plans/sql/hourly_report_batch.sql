q1 AS (SELECT group_country AS k, count(*) AS c FROM messages WHERE mtime >= 1780437600000 AND mtime < 1780459200000 AND group_country IS NOT NULL GROUP BY 1),
q2 AS (
    SELECT group_state AS k, coalesce(list_sort(list(group_name) FILTER (WHERE group_name IS NOT NULL)), []::VARCHAR[]) AS n
    FROM messages WHERE mtime >= 1780448400000 AND mtime < 1780459200000 AND group_state IS NOT NULL GROUP BY 1
),
topic_rows AS (
    SELECT group_country, unnest(topic_names) AS group_topic FROM messages
    WHERE mtime >= 1780437600000 AND mtime < 1780459200000 AND group_country IS NOT NULL AND topic_names IS NOT NULL
),
counts AS (SELECT group_country, group_topic, count(*) AS c FROM topic_rows WHERE group_topic IS NOT NULL GROUP BY 1, 2),
q3 AS (
    SELECT group_country AS k, group_topic AS t, c FROM (
        SELECT *, row_number() OVER (PARTITION BY group_country ORDER BY c DESC, group_topic) AS rn FROM counts
    ) WHERE rn = 1
),
s1 AS (SELECT coalesce(list(json_object(k, c) ORDER BY k), []) AS st FROM q1),
s2 AS (SELECT coalesce(list(json_object(k, n) ORDER BY k), []) AS st FROM q2),
s3 AS (SELECT coalesce(list(json_object(k, json_object(t, c)) ORDER BY k), []) AS st FROM q3)
SELECT 1 AS question, DATE '2026-06-03' AS report_date, 5 AS report_hour, '22:00' AS time_start, '4:00' AS time_end,
       json_object('time_start', '22:00', 'time_end', '4:00', 'statistics', st)::VARCHAR AS document FROM s1
UNION ALL
SELECT 2, DATE '2026-06-03', 5, '1:00', '4:00', json_object('time_start', '1:00', 'time_end', '4:00', 'statistics', st)::VARCHAR FROM s2
UNION ALL
SELECT 3, DATE '2026-06-03', 5, '22:00', '4:00', json_object('time_start', '22:00', 'time_end', '4:00', 'statistics', st)::VARCHAR FROM s3
