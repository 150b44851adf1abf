-- English geotagged posts inside the continental box.
SELECT post_id, ts, text, geo.latitude AS latitude, geo.longitude AS longitude
FROM posts
WHERE text IS NOT NULL AND lang = 'en' AND geo.latitude IS NOT NULL AND geo.longitude IS NOT NULL
  AND geo.latitude BETWEEN 25.5 AND 49.0 AND geo.longitude BETWEEN -125.0 AND -67.0
