-- Relevant postings open, opened and last seen on each crawl day.
--@include _valid
--@include _population
--@include _spans
SELECT d.date, r.region, c.title_class, count(first_date) AS open, count(*) FILTER (first_date = d.date) AS opened,
       count(*) FILTER (last_date = d.date) AS last_seen
FROM (SELECT DISTINCT date FROM valid) d
CROSS JOIN (SELECT unnest(['CA', 'NY', 'OR', 'WA']) AS region) r
CROSS JOIN (SELECT unnest(['AI', 'ANA', 'DE', 'DS', 'ML', 'PRG', 'STAT']) AS title_class) c
LEFT JOIN spans s ON s.region = r.region AND s.title_class = c.title_class AND d.date BETWEEN first_date AND last_date
GROUP BY ALL
