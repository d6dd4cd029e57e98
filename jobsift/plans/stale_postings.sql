-- Postings whose latest sighting is before 2024-03-31 minus 7 days.
--@include _valid
, last AS (
    SELECT title, company, city, state, max(date) AS last_date FROM keyed GROUP BY ALL
)
SELECT p.job_id, p.title, p.company, p.city, p.state, l.last_date,
       CAST(DATE '2024-03-31' - l.last_date AS INTEGER) AS idle_days
FROM postings p JOIN last l
  ON l.title IS NOT DISTINCT FROM p.title AND l.company IS NOT DISTINCT FROM p.company
 AND l.city = p.city AND l.state = p.state
WHERE l.last_date < DATE '2024-03-31' - INTERVAL 7 DAY
