-- Geotagged posts in no region, placed in the nearest one within a quarter of a degree.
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
    SELECT row_number() OVER () AS pid, post_id, ts, geo.latitude AS lat, geo.longitude AS lon, cos(radians(geo.latitude)) AS c
    FROM posts WHERE geo.latitude IS NOT NULL AND geo.longitude IS NOT NULL
),
inside AS (
    SELECT DISTINCT pid FROM (
        SELECT p.pid, e.region_id
        FROM pts p JOIN edges e
          ON ((e.y1 > p.lat) <> (e.y2 > p.lat))
         AND p.lon < CASE WHEN e.y2 <> e.y1 THEN (e.x2 - e.x1) * (p.lat - e.y1) / (e.y2 - e.y1) + e.x1 END
        GROUP BY p.pid, e.region_id HAVING count(*) % 2 = 1)
),
shifted AS (
    SELECT p.pid, p.lat, p.lon, e.region_id, e.state_name, e.country, (e.x2 - e.x1) * c AS dx, e.y2 - e.y1 AS dy, (p.lon - e.x1) * c AS px, p.lat - e.y1 AS py
    FROM pts p JOIN edges e ON p.lat BETWEEN least(e.y1, e.y2) - 0.25 AND greatest(e.y1, e.y2) + 0.25
    WHERE p.pid NOT IN (SELECT pid FROM inside)
),
shares AS (
    SELECT *, CASE WHEN dx * dx + dy * dy > 0 THEN greatest(0.0, least(1.0, (px * dx + py * dy) / (dx * dx + dy * dy))) ELSE 0.0 END AS t FROM shifted
),
away AS (
    SELECT pid, region_id, any_value(state_name) AS state_name, any_value(country) AS country,
           min(sqrt((px - t * dx) * (px - t * dx) + (py - t * dy) * (py - t * dy))) AS distance
    FROM shares GROUP BY pid, region_id
),
chosen AS (
    SELECT pid, min({'region_id': region_id, 'state_name': state_name, 'country': country, 'distance': distance}) AS r
    FROM (SELECT *, min(distance) OVER (PARTITION BY pid) AS least_distance FROM away)
    WHERE least_distance <= 0.25 AND distance < least_distance + 1e-9 GROUP BY pid
)
SELECT p.post_id, p.ts, p.lat AS latitude, p.lon AS longitude, r.region_id, r.state_name, r.country, r.distance
FROM chosen JOIN pts p USING (pid)
