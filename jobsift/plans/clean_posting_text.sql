-- Cleaned text of each posting.
--@include _valid
--@include _ranking
SELECT job_id, c AS clean_text FROM clean
