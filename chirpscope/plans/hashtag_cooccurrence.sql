-- Rows in which two different non-empty hashtags appear together.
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
sets AS (
    SELECT row_number() OVER () AS rid, list_sort(list_distinct(list_filter(tags, lambda x: x <> ''))) AS s
    FROM tagged
),
tags AS (SELECT rid, unnest(s) AS t FROM sets)
SELECT a.t AS tag_a, b.t AS tag_b, count(*) AS n_rows
FROM tags a JOIN tags b ON a.rid = b.rid AND a.t < b.t
GROUP BY a.t, b.t
