-- Hashtags sharing a lower-cased form with another spelling.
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
counts AS (SELECT hashtag, lower(hashtag) AS folded, count(*) AS n FROM occ WHERE hashtag <> '' GROUP BY hashtag),
folds AS (SELECT folded, count(*) AS n_variants, sum(n)::BIGINT AS n_folded FROM counts GROUP BY folded)
SELECT c.hashtag, c.folded, c.n, f.n_variants, f.n_folded
FROM counts c JOIN folds f USING (folded) WHERE f.n_variants >= 2
