-- Every distinct raw location (null as one value) with city, state and sighting count.
WITH parts AS (
    SELECT location, string_split(regexp_replace(location, '\p{Nd}', '', 'g'), ',') AS p FROM sightings
),
norm AS (
    SELECT location,
           CASE WHEN location IS NOT NULL AND len(p) = 2
                THEN regexp_replace(p[1], '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') ELSE 'NA' END AS city,
           CASE WHEN location IS NOT NULL AND len(p) = 2
                THEN regexp_replace(p[2], '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') ELSE 'NA' END AS state
    FROM parts
)
SELECT location, city, state, city || ',' || state AS normalized, count(*) AS sightings
FROM norm GROUP BY ALL
