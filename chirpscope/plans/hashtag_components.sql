-- Components of the co-occurrence graph, labelled by their smallest hashtag.
WITH RECURSIVE tagged AS (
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
tags AS (SELECT rid, unnest(s) AS t FROM sets),
edges AS (SELECT DISTINCT a.t AS x, b.t AS y FROM tags a JOIN tags b ON a.rid = b.rid AND a.t <> b.t),
verts AS (SELECT DISTINCT hashtag AS v FROM occ WHERE hashtag <> ''),
reach(v, c) AS (
    SELECT v, v FROM verts
    UNION
    SELECT r.v, e.y FROM reach r JOIN edges e ON e.x = r.c
),
comp AS (SELECT v, min(c) AS c FROM reach GROUP BY v)
SELECT v AS hashtag, c AS component, count(*) OVER (PARTITION BY c) AS size FROM comp
