-- Distinct (city, state) of postings, numbered by state then city (byte order).
--@include _valid
SELECT row_number() OVER (ORDER BY state COLLATE "C", city COLLATE "C") AS location_id, city, state, count(*) AS postings
FROM postings GROUP BY city, state
