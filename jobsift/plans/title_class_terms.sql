-- The 25 words of each title class whose share in the class exceeds that elsewhere by most.
--@include _valid
--@include _ranking
, pop AS (
    SELECT job_id, title_class FROM (
        SELECT job_id,
--@include _classes
        AS title_class FROM (SELECT job_id, title AS t FROM postings)
    ) WHERE title_class <> 'NA'
),
sizes AS (SELECT title_class, count(*) AS a_all, (SELECT count(*) FROM pop) AS p_all FROM pop GROUP BY title_class),
words AS (SELECT DISTINCT job_id, title_class, unnest(t) AS word FROM pop JOIN filt USING (job_id)),
inside AS (SELECT title_class, word, count(*) AS a FROM words WHERE word <> '' GROUP BY ALL),
counted AS (SELECT *, sum(a) OVER (PARTITION BY word) AS w FROM inside JOIN sizes USING (title_class)),
ahead AS (SELECT *, CASE WHEN p_all > a_all THEN a * p_all - w * a_all ELSE a END AS d FROM counted)
SELECT title_class, CAST(row_number() OVER (PARTITION BY title_class ORDER BY d DESC, word) AS INTEGER) AS rank, word,
       a / a_all AS share_in, CASE WHEN p_all > a_all THEN (w - a) / (p_all - a_all) ELSE 0 END AS share_out
FROM ahead WHERE d > 0
QUALIFY rank <= 25
