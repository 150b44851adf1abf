-- First appearance of each hashtag and its occurrences in the first hour.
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
f AS (SELECT hashtag, min(ts) AS first_ts, count(*) AS n_total FROM occ GROUP BY hashtag)
SELECT f.hashtag, f.first_ts, f.n_total,
       count(*) FILTER (WHERE o.ts < f.first_ts + INTERVAL 1 HOUR) AS n_first_hour
FROM f JOIN occ o USING (hashtag)
GROUP BY f.hashtag, f.first_ts, f.n_total
