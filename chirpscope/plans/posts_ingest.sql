-- Landed rows the jobs can use: text and lang both present.
SELECT post_id, ts, received_at, user_id, text, lang, geo, retweeted_status
FROM posts WHERE text IS NOT NULL AND lang IS NOT NULL
