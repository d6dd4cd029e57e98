-- TF-IDF weights per posting and bucket.
--@include _valid
--@include _ranking
SELECT job_id, bucket, tf, weight FROM feat
