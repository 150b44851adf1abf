-- Hashtag-hours with >= 10 occurrences and >= 4x the mean hourly count of the 6 hours before.
WITH tagged AS (
    SELECT post_id, ts, user_id, lang,
           list_transform(
               list_filter(string_split_regex(text, '[ .,:\n\t]'), lambda x: starts_with(x, '#')),
               lambda x: replace(x, '#', '')) AS tags
    FROM posts
    WHERE text IS NOT NULL AND contains(text, '#')
),
occ AS (
    SELECT post_id, ts, user_id, lang,
           unnest(tags) AS hashtag,
           CAST(unnest(range(1, len(tags) + 1)) AS INTEGER) AS ordinal
    FROM tagged
),
hourly AS (SELECT epoch_us(ts) // 3600000000 AS h, hashtag, count(*) AS n FROM occ GROUP BY 1, 2),
scored AS (
    SELECT c.h, c.hashtag, c.n,
           coalesce((SELECT sum(p.n) FROM hourly p WHERE p.hashtag = c.hashtag AND p.h BETWEEN c.h - 6 AND c.h - 1), 0) / 6.0 AS baseline
    FROM hourly c
)
SELECT to_timestamp(h * 3600) AS hour, hashtag, n, baseline, CASE WHEN baseline > 0 THEN n / baseline END AS ratio
FROM scored WHERE h >= (SELECT min(h) FROM hourly) + 6 AND n >= 10 AND n >= 4.0 * baseline
