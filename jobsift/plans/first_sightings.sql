-- Each posting's first valid sighting.
--@include _valid
SELECT title, company, city, state, date AS first_date, record_id AS first_record_id
FROM (SELECT *, row_number() OVER (PARTITION BY title, company, city, state ORDER BY job_number) AS r FROM keyed)
WHERE r = 1
