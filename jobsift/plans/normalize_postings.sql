-- Postings with ids instead of their title, company and location.
--@include _valid
, ts AS (SELECT row_number() OVER (ORDER BY title COLLATE "C") AS title_id, title FROM (SELECT DISTINCT title FROM postings WHERE title IS NOT NULL)),
cs AS (SELECT row_number() OVER (ORDER BY company COLLATE "C") AS company_id, company FROM (SELECT DISTINCT company FROM postings WHERE company IS NOT NULL)),
ls AS (SELECT row_number() OVER (ORDER BY state COLLATE "C", city COLLATE "C") AS location_id, city, state FROM (SELECT DISTINCT city, state FROM postings))
SELECT job_id, title_id, company_id, location_id, date, link, text
FROM postings p LEFT JOIN ts USING (title) LEFT JOIN cs USING (company)
JOIN ls ON ls.city IS NOT DISTINCT FROM p.city AND ls.state IS NOT DISTINCT FROM p.state
