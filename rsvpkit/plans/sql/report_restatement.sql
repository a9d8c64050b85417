-- Reports of every hour from what had arrived (v = 0) and from all messages (v = 1), where the two differ.
span AS (SELECT min("timestamp") AS lo, max("timestamp") AS hi FROM rsvp_log),
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', lo) + INTERVAL 1 HOUR, date_trunc('hour', hi) + INTERVAL 2 HOUR, INTERVAL 1 HOUR)) AS as_of
    FROM span
),
views AS (SELECT as_of, epoch_ms(as_of) AS a, unnest([0, 1]) AS v FROM hours),
seen AS (
    SELECT h.as_of, h.a, h.v, m.* FROM views h JOIN messages m
      ON m.mtime >= h.a - 7 * 3600000 AND m.mtime < h.a - 3600000 AND (h.v = 1 OR m."timestamp" < h.as_of)
),
q1 AS (SELECT as_of, v, group_country AS k, count(*) AS c FROM seen WHERE group_country IS NOT NULL GROUP BY ALL),
q2 AS (
    SELECT as_of, v, group_state AS k, coalesce(list_sort(list(group_name) FILTER (WHERE group_name IS NOT NULL)), []::VARCHAR[]) AS n
    FROM seen WHERE mtime >= a - 4 * 3600000 AND group_state IS NOT NULL GROUP BY ALL
),
topic_rows AS (SELECT as_of, v, group_country, unnest(topic_names) AS group_topic FROM seen WHERE group_country IS NOT NULL AND topic_names IS NOT NULL),
counts AS (SELECT as_of, v, group_country, group_topic, count(*) AS c FROM topic_rows WHERE group_topic IS NOT NULL GROUP BY ALL),
q3 AS (
    SELECT as_of, v, group_country AS k, group_topic AS t, c FROM counts
    QUALIFY row_number() OVER (PARTITION BY as_of, v, group_country ORDER BY c DESC, group_topic) = 1
),
statistics AS (
    SELECT as_of, v, 1 AS question, list(json_object(k, c) ORDER BY k) AS st FROM q1 GROUP BY ALL
    UNION ALL SELECT as_of, v, 2, list(json_object(k, n) ORDER BY k) FROM q2 GROUP BY ALL
    UNION ALL SELECT as_of, v, 3, list(json_object(k, json_object(t, c)) ORDER BY k) FROM q3 GROUP BY ALL
),
questions AS (
    SELECT as_of, v, question, ((a // 3600000 - CASE question WHEN 2 THEN 4 ELSE 7 END) % 24 + 24) % 24 AS first, ((a // 3600000 - 1) % 24 + 24) % 24 AS last
    FROM (SELECT *, unnest([1, 2, 3]) AS question FROM views)
),
docs AS (
    SELECT as_of, v, question, json_object('time_start', first || ':00', 'time_end', last || ':00', 'statistics', coalesce(st, []))::VARCHAR AS document
    FROM questions LEFT JOIN statistics USING (as_of, v, question)
)
SELECT o.as_of, o.question, o.document AS stored_document, n.document
FROM docs o JOIN docs n ON o.as_of = n.as_of AND o.question = n.question AND o.v = 0 AND n.v = 1
WHERE o.document <> n.document
