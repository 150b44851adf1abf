-- Mean sentiment per US state code, words scored with each sense at its own rank.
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
),
lexicon AS (
    SELECT word, 100 * avg(score) AS word_score FROM scored WHERE pos IN ('n', 'a', 'r', 'v') GROUP BY word
),
cleaned AS (
    SELECT row_number() OVER () AS rid, *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
        text, '''s|''m|''re|''ve', '', 'g'),
        '(^|[^\p{L}\p{Nd}_])(https?|ftp|file)://[-a-zA-Z0-9+&@#/%?=~_|!:,.;]*[-a-zA-Z0-9+&@#/%=~_|]', '\1', 'g'),
        '(^|[^\p{L}\p{Nd}_])RT([^\p{L}\p{Nd}_]|$)', '\1' || chr(1) || '\2', 'g'),
        '(^|[^\p{L}\p{Nd}_])RT([^\p{L}\p{Nd}_]|$)', '\1' || chr(1) || '\2', 'g'),
        '@\w*|#\w*|[^@#\p{L}\p{N} ]+', '', 'g') AS clean
    FROM posts WHERE text IS NOT NULL
),
toks AS (
    SELECT rid, string_split(trim(clean, ' '), ' ') AS tokens FROM cleaned
),
token_rows AS (
    SELECT rid, unnest(tokens) AS token, CAST(unnest(range(1, len(tokens) + 1)) AS INTEGER) AS token_no FROM toks
),
token_scored AS (
    SELECT t.rid, t.token, t.token_no, coalesce(l.word_score, 0.0) AS score, l.word IS NOT NULL AS known
    FROM token_rows t LEFT JOIN lexicon l ON t.token = l.word
),
row_scores AS (
    SELECT c.*, s.n_tokens, s.score
    FROM cleaned c JOIN (
        SELECT rid, CAST(count(*) AS INTEGER) AS n_tokens, sum(score) / count(*) AS score
        FROM token_scored GROUP BY rid) s USING (rid)
),
geo_rows AS (
    SELECT post_id, ts, score, geo.latitude AS latitude, geo.longitude AS longitude
    FROM row_scores
    WHERE lang = 'en' AND geo.latitude IS NOT NULL AND geo.longitude IS NOT NULL
      AND geo.latitude BETWEEN 25.5 AND 49.0 AND geo.longitude BETWEEN -125.0 AND -67.0
),
named_regions AS (       -- one name a region: the smallest of its rings
    SELECT region_id, name.state_name AS state_name, name.country AS country, ring
    FROM (SELECT region_id, ring, min({'state_name': state_name, 'country': country}) OVER (PARTITION BY region_id) AS name FROM regions)
),
edges AS (
    SELECT region_id, state_name, country, ring[i].longitude AS x1, ring[i].latitude AS y1,
           ring[(i % len(ring)) + 1].longitude AS x2, ring[(i % len(ring)) + 1].latitude AS y2
    FROM (SELECT region_id, state_name, country, ring, unnest(range(1, len(ring) + 1)) AS i FROM named_regions)
),
gpts AS (
    SELECT row_number() OVER () AS pid, post_id, ts, score, latitude AS lat, longitude AS lon FROM geo_rows
),
hits AS (
    SELECT p.pid, e.region_id, e.state_name, e.country
    FROM gpts p JOIN edges e
      ON ((e.y1 > p.lat) <> (e.y2 > p.lat))
     AND p.lon < CASE WHEN e.y2 <> e.y1 THEN (e.x2 - e.x1) * (p.lat - e.y1) / (e.y2 - e.y1) + e.x1 END
    GROUP BY p.pid, e.region_id, e.state_name, e.country HAVING count(*) % 2 = 1
),
placed AS (
    SELECT pid, r.region_id, r.state_name, r.country
    FROM (SELECT pid, min({'region_id': region_id, 'state_name': state_name, 'country': country}) AS r
          FROM hits GROUP BY pid)
),
state_rows AS (
    SELECT g.ts, g.score, pl.region_id, pl.state_name, pl.country, sc.state_code
    FROM gpts g JOIN placed pl USING (pid)
    LEFT JOIN state_codes sc ON sc.state_name = pl.state_name AND pl.country = 'United States of America'
)
SELECT state_code, count(*) AS n_posts, avg(score) AS avg_score
FROM state_rows WHERE state_code IS NOT NULL GROUP BY state_code
