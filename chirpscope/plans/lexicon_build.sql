-- Word score: 100 x mean of the word's n/a/r/v scores (insert-order vectors).
WITH RECURSIVE lines AS (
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
ordered AS (
    SELECT word, pos, rank, score,
           row_number() OVER (PARTITION BY word, pos ORDER BY line_no, term_no) AS seq,
           count(*) OVER (PARTITION BY word, pos) AS n_senses
    FROM senses
),
fold AS (
    SELECT word, pos, seq, n_senses,
           list_concat(list_resize([]::DOUBLE[], rank - 1, 0.0), [score]) AS vec
    FROM ordered WHERE seq = 1
    UNION ALL
    SELECT f.word, f.pos, o.seq, f.n_senses,
           list_concat(list_concat(
               list_slice(list_resize(f.vec, greatest(len(f.vec), o.rank - 1), 0.0), 1, o.rank - 1),
               [o.score]),
               list_slice(list_resize(f.vec, greatest(len(f.vec), o.rank - 1), 0.0), o.rank,
                          greatest(len(f.vec), o.rank - 1)))
    FROM fold f JOIN ordered o ON o.word = f.word AND o.pos = f.pos AND o.seq = f.seq + 1
),
vectors AS (
    SELECT word, pos, vec AS senses, CAST(n_senses AS INTEGER) AS n_senses FROM fold WHERE seq = n_senses
),
scored AS (
    SELECT word, pos, senses, n_senses,
           list_reduce(list_transform(senses, lambda x, i: x / i), lambda a, b: a + b)
           / list_reduce(list_transform(senses, lambda x, i: 1.0 / i), lambda a, b: a + b) AS score
    FROM vectors
)
SELECT word, CAST(count(*) AS INTEGER) AS n_pos, 100 * avg(score) AS score
FROM scored WHERE pos IN ('n', 'a', 'r', 'v') GROUP BY word
