-- Per crawl date: valid records and postings first seen that date.
--@include _valid
, per_day AS (SELECT date, count(*) AS sightings FROM valid GROUP BY date),
new AS (SELECT date, count(*) AS n FROM postings GROUP BY date)
SELECT d.date, d.sightings, coalesce(n.n, 0) AS new_postings FROM per_day d LEFT JOIN new n USING (date)
