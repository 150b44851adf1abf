-- Malformed data lines with the first reason that applies.
WITH lines AS (
    SELECT * FROM synsets WHERE pos IS NOT NULL AND pos <> '' AND NOT starts_with(pos, '#')
),
checked AS (
    SELECT line_no, pos,
           CASE
             WHEN pos_score IS NULL OR neg_score IS NULL THEN 'missing score'
             WHEN terms IS NULL OR terms = '' THEN 'missing terms'
             WHEN len(list_filter(string_split(terms, ' '), lambda t:
                      NOT contains(t, '#') OR split_part(t, '#', 1) = ''
                      OR NOT regexp_full_match(split_part(t, '#', 2), '[0-9]+')
                      OR TRY_CAST(split_part(t, '#', 2) AS INTEGER) IS NULL
                      OR TRY_CAST(split_part(t, '#', 2) AS INTEGER) < 1)) > 0 THEN 'bad term'
           END AS reason
    FROM lines
)
SELECT line_no, pos, reason FROM checked WHERE reason IS NOT NULL
