-- Postings with a data-role title, with their class.
--@include _valid
SELECT job_id, title, title_class FROM (
    SELECT job_id, title,
--@include _classes
    AS title_class
    FROM (SELECT job_id, title, title AS t FROM postings)
) WHERE title_class <> 'NA'
