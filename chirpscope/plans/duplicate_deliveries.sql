-- post_ids delivered more than once and whether their copies are identical.
SELECT post_id, count(*) AS n_rows, min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT struct_pack(ts, received_at, user_id, text, lang, geo, retweeted_status)) = 1 AS identical
FROM posts GROUP BY post_id HAVING count(*) > 1
