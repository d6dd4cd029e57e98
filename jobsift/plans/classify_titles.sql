-- Every distinct sighting title (null as one value) with its title class.
SELECT title,
--@include _classes
AS title_class
FROM (SELECT DISTINCT title, title AS t FROM sightings)
