-- Ranked postings per title class and region.
--@include _valid
--@include _ranking
SELECT title_class, region, count(*) AS n FROM (
    SELECT region,
--@include _classes
    AS title_class
    FROM (SELECT *, title AS t FROM ranked)
) GROUP BY ALL
