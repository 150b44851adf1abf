-- Ten most used hashtags per language (null language is a group of its own).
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
counts AS (SELECT lang, hashtag, count(*) AS n FROM occ GROUP BY lang, hashtag),
ranked AS (SELECT lang, hashtag, n, row_number() OVER (PARTITION BY lang ORDER BY n DESC, hashtag ASC) AS rnk FROM counts)
SELECT lang, CAST(rnk AS INTEGER) AS rank, hashtag, n FROM ranked WHERE rnk <= 10
