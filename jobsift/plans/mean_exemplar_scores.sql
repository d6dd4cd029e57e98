-- Mean integer percent of every posting over the exemplar postings.
--@include _valid
--@include _ranking
SELECT job_id, score FROM scores
