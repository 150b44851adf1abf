-- Points of valid scored-point lines with no non-null geocoder answer.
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
)
SELECT latitude, longitude, count(*) AS n_lines
FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM geocodes g WHERE g.latitude = v.latitude AND g.longitude = v.longitude
                  AND g.address IS NOT NULL)
GROUP BY latitude, longitude
