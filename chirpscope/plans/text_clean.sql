-- Cleaned post text (contractions, URLs, mentions, hashtags, RT, punctuation removed).
SELECT post_id, ts, lang, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
        text, '''s|''m|''re|''ve', '', 'g'),
        '(^|[^\p{L}\p{Nd}_])(https?|ftp|file)://[-a-zA-Z0-9+&@#/%?=~_|!:,.;]*[-a-zA-Z0-9+&@#/%=~_|]', '\1', 'g'),
        '(^|[^\p{L}\p{Nd}_])RT([^\p{L}\p{Nd}_]|$)', '\1' || chr(1) || '\2', 'g'),
        '(^|[^\p{L}\p{Nd}_])RT([^\p{L}\p{Nd}_]|$)', '\1' || chr(1) || '\2', 'g'),
        '@\w*|#\w*|[^@#\p{L}\p{N} ]+', '', 'g') AS clean
FROM posts WHERE text IS NOT NULL
