-- Top 3 originals per 300-minute window by largest observed count, ties by id.
WITH obs AS (
    SELECT post_id, ts, retweeted_status.post_id AS original_id,
           retweeted_status.retweet_count AS retweet_count
    FROM posts
    WHERE retweeted_status IS NOT NULL AND retweeted_status.retweet_count IS NOT NULL
),
w AS (
    SELECT (epoch_us(ts) // 60000000) + k AS e, original_id, max(retweet_count) AS max_count,
           count(*) AS n_rows
    FROM obs, range(1, 301) AS r(k)
    WHERE original_id IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY e ORDER BY max_count DESC, original_id ASC) AS rnk FROM w
)
SELECT to_timestamp((e - 300) * 60) AS window_start, to_timestamp(e * 60) AS window_end,
       CAST(rnk AS INTEGER) AS rank, original_id, max_count, n_rows
FROM ranked WHERE rnk <= 3
