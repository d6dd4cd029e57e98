-- New relevant postings per observed first-seen date and title class.
--@include _valid
--@include _population
SELECT o.date,
       count(p.job_id) FILTER (WHERE p.title_class = 'AI') AS "AI",
       count(p.job_id) FILTER (WHERE p.title_class = 'ANA') AS "ANA",
       count(p.job_id) FILTER (WHERE p.title_class = 'DE') AS "DE",
       count(p.job_id) FILTER (WHERE p.title_class = 'DS') AS "DS",
       count(p.job_id) FILTER (WHERE p.title_class = 'ML') AS "ML",
       count(p.job_id) FILTER (WHERE p.title_class = 'PRG') AS "PRG",
       count(p.job_id) FILTER (WHERE p.title_class = 'STAT') AS "STAT"
FROM observed o LEFT JOIN population p USING (date) GROUP BY o.date
