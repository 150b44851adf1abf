-- The 20 accounts with the most rows, their distinct texts and share of all rows.
WITH per_user AS (SELECT user_id, count(*) AS n_rows, count(DISTINCT text) AS n_distinct_texts FROM posts GROUP BY user_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY n_rows DESC, user_id ASC) AS rnk FROM per_user)
SELECT CAST(rnk AS INTEGER) AS rank, user_id, n_rows, n_distinct_texts, n_rows / (SELECT count(*) FROM posts) AS share
FROM ranked WHERE rnk <= 20
