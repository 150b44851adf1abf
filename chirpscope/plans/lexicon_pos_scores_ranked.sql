-- Sense vector with each sense at its own rank (latest line wins), and its rank-weighted mean.
WITH lines AS (
    SELECT * FROM synsets WHERE pos IS NOT NULL AND pos <> '' AND NOT starts_with(pos, '#')
),
terms AS (
    SELECT line_no, pos, synset_id, pos_score - neg_score AS score,
           unnest(string_split(terms, ' ')) AS term,
           CAST(unnest(range(1, len(string_split(terms, ' ')) + 1)) AS INTEGER) AS term_no
    FROM lines
),
senses AS (
    SELECT line_no, pos, synset_id, term_no, split_part(term, '#', 1) AS word,
           CAST(split_part(term, '#', 2) AS INTEGER) AS rank, score
    FROM terms
),
latest AS (
    SELECT word, pos, rank, arg_max(score, line_no * 100000 + term_no) AS score FROM senses GROUP BY word, pos, rank
),
dims AS (
    SELECT word, pos, max(rank) AS len, map(list(rank), list(score)) AS m FROM latest GROUP BY word, pos
),
counts AS (SELECT word, pos, CAST(count(*) AS INTEGER) AS n_senses FROM senses GROUP BY word, pos),
vectors AS (
    SELECT d.word, d.pos,
           list_transform(range(1, d.len + 1), lambda r: coalesce(d.m[r], 0.0)) AS senses,
           c.n_senses
    FROM dims d JOIN counts c USING (word, pos)
),
scored AS (
    SELECT word, pos, senses, n_senses,
           list_reduce(list_transform(senses, lambda x, i: x / i), lambda a, b: a + b)
           / list_reduce(list_transform(senses, lambda x, i: 1.0 / i), lambda a, b: a + b) AS score
    FROM vectors
)
SELECT word, pos, senses, n_senses, score FROM scored
