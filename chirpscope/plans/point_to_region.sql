-- Geotagged posts placed in regions by the even-odd ring test (smallest region_id wins).
WITH named_regions AS (       -- one name a region: the smallest of its rings
    SELECT region_id, name.state_name AS state_name, name.country AS country, ring
    FROM (SELECT region_id, ring, min({'state_name': state_name, 'country': country}) OVER (PARTITION BY region_id) AS name FROM regions)
),
edges AS (
    SELECT region_id, state_name, country, ring[i].longitude AS x1, ring[i].latitude AS y1,
           ring[(i % len(ring)) + 1].longitude AS x2, ring[(i % len(ring)) + 1].latitude AS y2
    FROM (SELECT region_id, state_name, country, ring, unnest(range(1, len(ring) + 1)) AS i FROM named_regions)
),
pts AS (
    SELECT row_number() OVER () AS pid, post_id, ts, geo.latitude AS lat, geo.longitude AS lon
    FROM posts WHERE geo.latitude IS NOT NULL AND geo.longitude IS NOT NULL
),
hits AS (
    SELECT p.pid, e.region_id, e.state_name, e.country
    FROM pts p JOIN edges e
      ON ((e.y1 > p.lat) <> (e.y2 > p.lat))
     AND p.lon < CASE WHEN e.y2 <> e.y1 THEN (e.x2 - e.x1) * (p.lat - e.y1) / (e.y2 - e.y1) + e.x1 END
    GROUP BY p.pid, e.region_id, e.state_name, e.country HAVING count(*) % 2 = 1
),
placed AS (
    SELECT pid, r.region_id, r.state_name, r.country
    FROM (SELECT pid, min({'region_id': region_id, 'state_name': state_name, 'country': country}) AS r
          FROM hits GROUP BY pid)
)
SELECT p.post_id, p.ts, p.lat AS latitude, p.lon AS longitude, pl.region_id, pl.state_name, pl.country
FROM pts p JOIN placed pl USING (pid)
