-- Cosine and integer percent of every posting against every exemplar posting.
--@include _valid
--@include _ranking
SELECT job_id, exemplar_job_id, cosine, pct FROM pair_pct
