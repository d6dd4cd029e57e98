,
population AS (
    SELECT job_id, date, CASE WHEN state = 'NJ' THEN 'NY' ELSE state END AS region, title_class, company
    FROM (
        SELECT *,
--@include _classes
        AS title_class
        FROM (SELECT *, title AS t FROM postings)
    )
    WHERE title_class <> 'NA' AND state IN ('CA', 'NY', 'NJ', 'WA', 'OR')
),
observed AS (SELECT DISTINCT date FROM population)
