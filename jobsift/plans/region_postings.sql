-- Postings in covered states with their report region.
--@include _valid
SELECT job_id, state, CASE WHEN state = 'NJ' THEN 'NY' ELSE state END AS region
FROM postings WHERE state IN ('CA', 'WA', 'OR', 'NY', 'NJ')
