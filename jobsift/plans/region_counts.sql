-- Rows of each region's ranked list.
--@include _valid
--@include _ranking
SELECT region, count(*) AS n FROM ranked GROUP BY region
