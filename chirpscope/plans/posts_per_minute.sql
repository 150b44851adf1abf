-- Rows, retweets and geotagged rows per minute of creation and language.
SELECT to_timestamp((epoch_us(ts) // 60000000) * 60) AS minute, lang, count(*) AS n_rows,
       count(retweeted_status) AS n_retweets, count(geo) AS n_geo
FROM posts GROUP BY 1, 2
