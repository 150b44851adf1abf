-- Geocoder addresses resolved to US state codes by the address rule.
WITH addr AS (SELECT latitude, longitude, address FROM geocodes WHERE address IS NOT NULL),
resolved AS (
    SELECT *, CASE WHEN regexp_full_match(substr(split_part(parts[-2], ';', 1), 2), '[0-9]+')
                   THEN substr(parts[-3], 2) ELSE substr(parts[-2], 2) END AS state_name
    FROM (SELECT *, string_split(address, ',') AS parts FROM addr)
    WHERE len(parts) > 3 AND parts[-1] = ' United States of America'
)
SELECT r.latitude, r.longitude, r.address, r.state_name, sc.state_code
FROM resolved r JOIN state_codes sc USING (state_name)
