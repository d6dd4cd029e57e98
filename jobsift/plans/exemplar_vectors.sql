-- TF-IDF vectors of the exemplar postings.
--@include _valid
--@include _ranking
SELECT job_id, bucket, weight FROM exv
