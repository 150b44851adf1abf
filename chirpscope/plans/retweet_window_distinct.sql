-- Distinct (retweet_count, text) pairs of each 300-minute window ending on each whole minute.
WITH obs AS (
    SELECT post_id, ts, retweeted_status.post_id AS original_id,
           retweeted_status.retweet_count AS retweet_count,
           replace(text, chr(10), ' ') AS text
    FROM posts
    WHERE retweeted_status IS NOT NULL AND retweeted_status.retweet_count IS NOT NULL
      AND text IS NOT NULL
)
SELECT DISTINCT to_timestamp(((epoch_us(ts) // 60000000) + k - 300) * 60) AS window_start,
       to_timestamp(((epoch_us(ts) // 60000000) + k) * 60) AS window_end, retweet_count, text
FROM obs, range(1, 301) AS r(k)
