per_group AS (
    SELECT make_timestamptz((mtime - ((mtime % 3600000 + 3600000) % 3600000)) * 1000) AS hour_start,
           group_country, group_id, count(*) AS count
    FROM messages
    WHERE mtime IS NOT NULL AND group_country IS NOT NULL AND group_id IS NOT NULL
      AND mtime BETWEEN -62135596800000 AND 253402300799999
    GROUP BY 1, 2, 3
)
SELECT hour_start, group_country, group_id, count,
       sum(count) OVER (PARTITION BY hour_start, group_country) AS country_count,
       count / sum(count) OVER (PARTITION BY hour_start, group_country) AS share
FROM per_group
