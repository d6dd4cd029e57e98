-- Per posting: first and last date, days seen, sightings, distinct links and texts.
--@include _valid
SELECT p.job_id, min(k.date) AS first_date, max(k.date) AS last_date, count(DISTINCT k.date) AS days_seen,
       count(*) AS sightings, count(DISTINCT k.link) AS links, count(DISTINCT k.text) AS texts
FROM keyed k JOIN postings p
  ON k.title IS NOT DISTINCT FROM p.title AND k.company IS NOT DISTINCT FROM p.company
 AND k.city = p.city AND k.state = p.state
GROUP BY p.job_id
