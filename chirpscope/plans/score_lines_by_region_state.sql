-- Mean score per US state of valid scored-point lines placed in regions.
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
named_regions AS (       -- one name a region: the smallest of its rings
    SELECT region_id, name.state_name AS state_name, name.country AS country, ring
    FROM (SELECT region_id, ring, min({'state_name': state_name, 'country': country}) OVER (PARTITION BY region_id) AS name FROM regions)
),
edges AS (
    SELECT region_id, state_name, country, ring[i].longitude AS x1, ring[i].latitude AS y1,
           ring[(i % len(ring)) + 1].longitude AS x2, ring[(i % len(ring)) + 1].latitude AS y2
    FROM (SELECT region_id, state_name, country, ring, unnest(range(1, len(ring) + 1)) AS i FROM named_regions)
),
lpts AS (SELECT row_number() OVER () AS pid, score, latitude AS lat, longitude AS lon FROM valid),
hits AS (
    SELECT p.pid, e.region_id, e.state_name, e.country
    FROM lpts p JOIN edges e
      ON ((e.y1 > p.lat) <> (e.y2 > p.lat))
     AND p.lon < CASE WHEN e.y2 <> e.y1 THEN (e.x2 - e.x1) * (p.lat - e.y1) / (e.y2 - e.y1) + e.x1 END
    GROUP BY p.pid, e.region_id, e.state_name, e.country HAVING count(*) % 2 = 1
),
placed AS (
    SELECT pid, r.region_id, r.state_name, r.country
    FROM (SELECT pid, min({'region_id': region_id, 'state_name': state_name, 'country': country}) AS r
          FROM hits GROUP BY pid)
)
SELECT sc.state_code, count(*) AS n_lines, avg(l.score) AS avg_score
FROM lpts l JOIN placed pl USING (pid)
JOIN state_codes sc ON sc.state_name = pl.state_name AND pl.country = 'United States of America'
GROUP BY sc.state_code
