-- Occurrences and distinct authors per UTC day and hashtag.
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
SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day, hashtag,
       count(*) AS n, count(DISTINCT user_id) AS n_users
FROM occ GROUP BY 1, 2
