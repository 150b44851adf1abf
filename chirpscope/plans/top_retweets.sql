-- Top 3 distinct (retweet_count, text) pairs per 300-minute window ending on each whole minute.
WITH obs AS (
    SELECT post_id, ts, retweeted_status.post_id AS original_id,
           retweeted_status.retweet_count AS retweet_count,
           replace(text, chr(10), ' ') AS text
    FROM posts
    WHERE retweeted_status IS NOT NULL AND retweeted_status.retweet_count IS NOT NULL
      AND text IS NOT NULL
),
pairs AS (
    SELECT DISTINCT (epoch_us(ts) // 60000000) + k AS e, retweet_count, text
    FROM obs, range(1, 300 + 1) AS r(k)
    WHERE ts >= to_timestamp(((epoch_us(ts) // 60000000) + k - 300) * 60)
      AND ts < to_timestamp(((epoch_us(ts) // 60000000) + k) * 60)
),
ranked AS (
    SELECT e, retweet_count, text,
           row_number() OVER (PARTITION BY e ORDER BY retweet_count DESC, text ASC) AS rnk
    FROM pairs
)
SELECT to_timestamp((e - 300) * 60) AS window_start, to_timestamp(e * 60) AS window_end,
       CAST(rnk AS INTEGER) AS rank, retweet_count, text
FROM ranked WHERE rnk <= 3
