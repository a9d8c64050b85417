-- One spelling per city: outer white space and case do not matter, the most frequent trimmed spelling wins.
spelled AS (
    SELECT group_country, group_city, lower(regexp_replace(group_country, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS country,
           regexp_replace(group_city, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS city
    FROM messages WHERE group_country IS NOT NULL AND group_city IS NOT NULL
),
elected AS (
    SELECT country, lower(city) AS folded, city FROM (SELECT country, city, count(*) AS n FROM spelled GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY country, lower(city) ORDER BY n DESC, city) = 1
)
SELECT DISTINCT s.group_country, s.group_city, s.country, e.city
FROM spelled s JOIN elected e ON s.country = e.country AND lower(s.city) = e.folded
