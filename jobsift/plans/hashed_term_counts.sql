-- Bigram occurrences per posting and md5 bucket.
--@include _valid
--@include _ranking
SELECT job_id, bucket, tf FROM tf
