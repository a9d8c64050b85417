span AS (SELECT min("timestamp") AS lo, max("timestamp") AS hi FROM rsvp_log),
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', lo) + INTERVAL 1 HOUR, date_trunc('hour', hi) + INTERVAL 2 HOUR, INTERVAL 1 HOUR)) AS as_of
    FROM span
),
hours_ms AS (SELECT as_of, epoch_ms(as_of) AS a FROM hours),
seen AS (
    SELECT h.as_of, h.a, m.* FROM hours_ms h JOIN messages m
      ON m."timestamp" < h.as_of AND m.mtime >= h.a - 7 * 3600000 AND m.mtime < h.a - 3600000
)
SELECT as_of, group_country, count(*) AS count FROM seen WHERE group_country IS NOT NULL GROUP BY 1, 2
