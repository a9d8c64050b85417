-- The three topics per report hour and country that rose most above their share of the day before.
hours AS (
    SELECT unnest(generate_series(
        (SELECT date_trunc('hour', min("timestamp")) + INTERVAL 1 HOUR FROM rsvp_log),
        (SELECT date_trunc('hour', max("timestamp")) + INTERVAL 2 HOUR FROM rsvp_log), INTERVAL 1 HOUR)) AS as_of
),
listed AS (
    SELECT mtime, group_country, unnest(topic_names) AS group_topic FROM messages WHERE mtime IS NOT NULL AND group_country IS NOT NULL
),
counted AS (
    SELECT as_of, group_country, group_topic,
           count(*) FILTER (mtime >= epoch_ms(as_of) - 25200000) AS a, count(*) FILTER (mtime < epoch_ms(as_of) - 25200000) AS b
    FROM listed JOIN hours ON mtime >= epoch_ms(as_of) - 111600000 AND mtime < epoch_ms(as_of) - 3600000
    WHERE group_topic IS NOT NULL GROUP BY ALL
),
totals AS (
    SELECT *, sum(a) OVER c AS all_a, sum(b) OVER c AS all_b FROM counted WINDOW c AS (PARTITION BY as_of, group_country)
),
rising AS (
    SELECT *, all_a * (a + b) / (all_a + all_b) AS expected FROM totals WHERE a * all_b > b * all_a
),
scored AS (
    SELECT *, 2 * (a * ln(a / expected) + CASE WHEN b > 0 THEN b * ln(b / (a + b - expected)) ELSE 0 END) AS score FROM rising
)
SELECT as_of, group_country, group_topic,
       CAST(row_number() OVER (PARTITION BY as_of, group_country ORDER BY round(score, 6) DESC, group_topic) AS INTEGER) AS rank,
       a AS count, expected, score
FROM scored QUALIFY rank <= 3
