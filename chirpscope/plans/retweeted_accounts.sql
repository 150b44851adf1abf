-- Retweets of each account: rows, people, originals and how far the originals were passed on.
WITH retweets AS (
    SELECT lower(regexp_extract(text, '^RT @([A-Za-z0-9_]+):', 1)) AS handle, user_id,
           retweeted_status.post_id AS original_id, retweeted_status.retweet_count AS n
    FROM posts WHERE retweeted_status IS NOT NULL AND regexp_matches(text, '^RT @[A-Za-z0-9_]+:')
),
originals AS (SELECT handle, original_id, coalesce(max(n), 0) AS most FROM retweets WHERE original_id IS NOT NULL GROUP BY ALL),
reaches AS (SELECT handle, CAST(sum(most) AS BIGINT) AS reach FROM originals GROUP BY handle)
SELECT handle, count(*) AS n_retweets, count(DISTINCT user_id) AS n_retweeters, count(DISTINCT original_id) AS n_originals,
       coalesce(any_value(reach), 0) AS reach
FROM retweets LEFT JOIN reaches USING (handle) GROUP BY handle
