-- Relevant postings per company and region, all history and first seen since 2024-03-17.
--@include _valid
--@include _population
SELECT company, region, count(*) AS postings,
       count(*) FILTER (WHERE date >= DATE '2024-03-31' - INTERVAL 14 DAY) AS recent
FROM population GROUP BY company, region
