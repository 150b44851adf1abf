-- Occurrences per one-minute tumbling window.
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
)
SELECT to_timestamp(m * 60) AS window_start, to_timestamp((m + 1) * 60) AS window_end,
       hashtag, count(*) AS n
FROM (SELECT epoch_us(ts) // 60000000 AS m, hashtag FROM occ)
GROUP BY m, hashtag
