-- Ranked region lists as of 2024-03-31.
--@include _valid
--@include _ranking
SELECT * FROM ranked
