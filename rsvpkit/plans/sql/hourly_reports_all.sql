span AS (SELECT min("timestamp") AS lo, max("timestamp") AS hi FROM rsvp_log),
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', lo) + INTERVAL 1 HOUR, date_trunc('hour', hi) + INTERVAL 2 HOUR, INTERVAL 1 HOUR)) AS as_of
    FROM span
),
hours_ms AS (SELECT as_of, epoch_ms(as_of) AS a FROM hours),
seen AS (
    SELECT h.as_of, h.a, m.* FROM hours_ms h JOIN messages m
      ON m."timestamp" < h.as_of AND m.mtime >= h.a - 7 * 3600000 AND m.mtime < h.a - 3600000
),
q1 AS (SELECT as_of, group_country AS k, count(*) AS c FROM seen WHERE group_country IS NOT NULL GROUP BY 1, 2),
q2 AS (
    SELECT as_of, group_state AS k, coalesce(list_sort(list(group_name) FILTER (WHERE group_name IS NOT NULL)), []::VARCHAR[]) AS n
    FROM seen WHERE mtime >= a - 4 * 3600000 AND group_state IS NOT NULL GROUP BY 1, 2
),
topic_rows AS (
    SELECT as_of, group_country, unnest(topic_names) AS group_topic FROM seen
    WHERE group_country IS NOT NULL AND topic_names IS NOT NULL
),
counts AS (SELECT as_of, group_country, group_topic, count(*) AS c FROM topic_rows WHERE group_topic IS NOT NULL GROUP BY 1, 2, 3),
q3 AS (
    SELECT as_of, group_country AS k, group_topic AS t, c FROM (
        SELECT *, row_number() OVER (PARTITION BY as_of, group_country ORDER BY c DESC, group_topic) AS rn FROM counts
    ) WHERE rn = 1
),
s1 AS (SELECT as_of, list(json_object(k, c) ORDER BY k) AS st FROM q1 GROUP BY 1),
s2 AS (SELECT as_of, list(json_object(k, n) ORDER BY k) AS st FROM q2 GROUP BY 1),
s3 AS (SELECT as_of, list(json_object(k, json_object(t, c)) ORDER BY k) AS st FROM q3 GROUP BY 1),
labels AS (
    SELECT as_of, a,
           CAST(((a // 3600000 - 7) % 24 + 24) % 24 AS VARCHAR) || ':00' AS start6,
           CAST(((a // 3600000 - 4) % 24 + 24) % 24 AS VARCHAR) || ':00' AS start3,
           CAST(((a // 3600000 - 1) % 24 + 24) % 24 AS VARCHAR) || ':00' AS end1
    FROM hours_ms
),
docs AS (
    SELECT l.as_of, 1 AS question, l.start6 AS time_start, l.end1 AS time_end,
           json_object('time_start', l.start6, 'time_end', l.end1, 'statistics', coalesce(s.st, []))::VARCHAR AS document
    FROM labels l LEFT JOIN s1 s USING (as_of)
    UNION ALL
    SELECT l.as_of, 2, l.start3, l.end1,
           json_object('time_start', l.start3, 'time_end', l.end1, 'statistics', coalesce(s.st, []))::VARCHAR
    FROM labels l LEFT JOIN s2 s USING (as_of)
    UNION ALL
    SELECT l.as_of, 3, l.start6, l.end1,
           json_object('time_start', l.start6, 'time_end', l.end1, 'statistics', coalesce(s.st, []))::VARCHAR
    FROM labels l LEFT JOIN s3 s USING (as_of)
)
SELECT as_of, question, time_start, time_end, document FROM docs
