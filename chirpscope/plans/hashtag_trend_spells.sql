-- Spells of successive minutes that a hashtag spent among the 25 most used of the 24 hours before.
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
panes AS (
    SELECT epoch_us(ts) // 60000000 AS minute, hashtag, count(*) AS n FROM occ GROUP BY ALL
),
grid AS (
    SELECT h.hashtag, e.minute + 1 AS e, coalesce(p.n, 0) AS n
    FROM (SELECT DISTINCT hashtag FROM panes) h
    CROSS JOIN (SELECT unnest(range(min(minute), max(minute) + 1)) AS minute FROM panes) e
    LEFT JOIN panes p ON p.hashtag = h.hashtag AND p.minute = e.minute
),
counts AS (
    SELECT hashtag, e, sum(n) OVER (PARTITION BY hashtag ORDER BY e ROWS BETWEEN 1439 PRECEDING AND CURRENT ROW) AS n
    FROM grid
),
charts AS (
    SELECT hashtag, e, n, row_number() OVER (PARTITION BY e ORDER BY n DESC, hashtag) AS rnk
    FROM counts WHERE n > 0 QUALIFY rnk <= 25
),
runs AS (
    SELECT *, e - row_number() OVER (PARTITION BY hashtag ORDER BY e) AS run FROM charts
)
SELECT hashtag, to_timestamp(min(e) * 60) AS first_end, to_timestamp(max(e) * 60) AS last_end,
       CAST(min(rnk) AS INTEGER) AS best_rank, CAST(max(n) AS BIGINT) AS peak_n
FROM runs GROUP BY hashtag, run
