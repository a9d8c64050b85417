topic_rows AS (
    SELECT group_country, unnest(topic_names) AS group_topic FROM messages
    WHERE mtime >= 1780437600000 AND mtime < 1780459200000 AND group_country IS NOT NULL AND topic_names IS NOT NULL
),
counts AS (
    SELECT group_country, group_topic, count(*) AS count FROM topic_rows
    WHERE group_topic IS NOT NULL GROUP BY group_country, group_topic
),
ranks AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY group_country ORDER BY count DESC, group_topic ASC) AS INTEGER) AS rank
    FROM counts
)
SELECT group_country, group_topic, count FROM ranks WHERE rank = 1
