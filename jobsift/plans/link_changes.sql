-- Sightings whose link differs from the posting's previous sighting.
--@include _valid
, seq AS (
    SELECT k.*, p.job_id,
           lag(k.link) OVER (PARTITION BY p.job_id ORDER BY k.job_number) AS prev,
           row_number() OVER (PARTITION BY p.job_id ORDER BY k.job_number) AS n
    FROM keyed k JOIN postings p
      ON k.title IS NOT DISTINCT FROM p.title AND k.company IS NOT DISTINCT FROM p.company
     AND k.city = p.city AND k.state = p.state
)
SELECT job_id, record_id, date, prev AS old_link, link AS new_link
FROM seq WHERE n > 1 AND prev IS DISTINCT FROM link
