-- Days between first and last sighting of relevant postings, as of the newest crawl date.
--@include _valid
--@include _population
--@include _spans
SELECT region, title_class, count(*) AS postings, avg(last_date - first_date) AS mean_days, median(last_date - first_date) AS median_days,
       count(*) FILTER (last_date >= (SELECT max(date) FROM valid) - 7) AS still_open
FROM spans GROUP BY region, title_class
