-- Mean score per US state of valid scored-point lines via geocoder addresses.
WITH parsed AS (
    SELECT line,
           CASE WHEN line = '' THEN 'empty'
                WHEN len(string_split(line, ',')) <> 3 THEN 'field count'
                WHEN len(list_filter(string_split(line, ','), lambda f: NOT regexp_full_match(f, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?'))) > 0 THEN 'not a number'
           END AS reason
    FROM score_lines
),
valid AS (
    SELECT CAST(split_part(line, ',', 1) AS DOUBLE) AS score, CAST(split_part(line, ',', 2) AS DOUBLE) AS latitude,
           CAST(split_part(line, ',', 3) AS DOUBLE) AS longitude
    FROM parsed WHERE reason IS NULL
),
addr AS (
    SELECT v.score, g.address
    FROM valid v JOIN (SELECT latitude, longitude, min(address) AS address FROM geocodes
                       WHERE address IS NOT NULL GROUP BY 1, 2) g USING (latitude, longitude)
),
resolved AS (
    SELECT *, CASE WHEN regexp_full_match(substr(split_part(parts[-2], ';', 1), 2), '[0-9]+')
                   THEN substr(parts[-3], 2) ELSE substr(parts[-2], 2) END AS state_name
    FROM (SELECT *, string_split(address, ',') AS parts FROM addr)
    WHERE len(parts) > 3 AND parts[-1] = ' United States of America'
)
SELECT sc.state_code, count(*) AS n_lines, avg(r.score) AS avg_score
FROM resolved r JOIN state_codes sc USING (state_name) GROUP BY sc.state_code
