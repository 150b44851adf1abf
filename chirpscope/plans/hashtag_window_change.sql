-- Sliding 5-minute count per hashtag and its change from the window one minute earlier.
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
ends AS (
    SELECT o.hashtag, o.ts, (epoch_us(o.ts) // 60000000) + k AS e
    FROM occ o, range(1, 6) AS r(k)
),
w AS (
    SELECT e, hashtag, count(*) AS n FROM ends
    WHERE ts >= to_timestamp((e - 5) * 60) AND ts < to_timestamp(e * 60)
    GROUP BY e, hashtag
),
joined AS (
    SELECT coalesce(cur.e, prev.e + 1) AS e, coalesce(cur.hashtag, prev.hashtag) AS hashtag,
           coalesce(cur.n, 0) AS n, coalesce(prev.n, 0) AS n_prev
    FROM w AS cur FULL OUTER JOIN w AS prev ON cur.e = prev.e + 1 AND cur.hashtag = prev.hashtag
)
SELECT to_timestamp(e * 60) AS window_end, hashtag, n, n_prev, n - n_prev AS change FROM joined
