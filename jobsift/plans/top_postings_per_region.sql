-- First 20 rows of each region's ranked list.
--@include _valid
--@include _ranking
SELECT * FROM ranked WHERE rank <= 20
