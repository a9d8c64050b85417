SELECT date_trunc('hour', "timestamp") AS arrival_hour,
       CASE WHEN mtime IS NULL THEN 'no_time'
            WHEN mtime > epoch_ms("timestamp") THEN 'ahead'
            WHEN epoch_ms("timestamp") < mtime // 3600000 * 3600000 + 2 * 3600000 THEN 'on_time'
            WHEN epoch_ms("timestamp") < mtime // 3600000 * 3600000 + 7 * 3600000 THEN 'within_window'
            ELSE 'missed' END AS lag,
       count(*) AS count
FROM messages
GROUP BY 1, 2
