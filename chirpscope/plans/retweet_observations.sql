-- One observation per retweet row; newlines in the text become spaces.
WITH obs AS (
    SELECT post_id, ts, retweeted_status.post_id AS original_id,
           retweeted_status.retweet_count AS retweet_count,
           replace(text, chr(10), ' ') AS text
    FROM posts
    WHERE retweeted_status IS NOT NULL AND retweeted_status.retweet_count IS NOT NULL
      AND text IS NOT NULL
)
SELECT * FROM obs
