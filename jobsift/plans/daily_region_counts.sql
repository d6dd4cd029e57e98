-- New relevant postings per observed first-seen date and region.
--@include _valid
--@include _population
SELECT o.date,
       count(p.job_id) FILTER (WHERE p.region = 'CA') AS "CA",
       count(p.job_id) FILTER (WHERE p.region = 'NY') AS "NY",
       count(p.job_id) FILTER (WHERE p.region = 'OR') AS "OR",
       count(p.job_id) FILTER (WHERE p.region = 'WA') AS "WA"
FROM observed o LEFT JOIN population p USING (date) GROUP BY o.date
