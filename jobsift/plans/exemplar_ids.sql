-- Lowest matching job_id of each active exemplar.
--@include _valid
--@include _ranking
SELECT exemplar_id, job_id, matches FROM ex
