-- Evolution of each retweeted original's captured count.
WITH obs AS (
    SELECT retweeted_status.post_id AS original_id, ts, retweeted_status.retweet_count AS c
    FROM posts WHERE retweeted_status.post_id IS NOT NULL
),
agg AS (
    SELECT original_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
           min(c) AS min_count, max(c) AS max_count
    FROM obs GROUP BY original_id
)
SELECT a.original_id, a.n_rows, a.first_ts, a.last_ts, a.min_count, a.max_count,
       (SELECT max(o.c) FROM obs o WHERE o.original_id = a.original_id AND o.ts = a.first_ts) AS first_count,
       (SELECT max(o.c) FROM obs o WHERE o.original_id = a.original_id AND o.ts = a.last_ts) AS last_count,
       EXISTS (SELECT 1 FROM posts p WHERE p.post_id = a.original_id) AS in_feed
FROM agg a
