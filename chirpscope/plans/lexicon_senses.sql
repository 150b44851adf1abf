-- One row per term of each data line of the lexicon.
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
)
SELECT line_no, pos, synset_id, term_no, word, rank, score FROM senses
