-- Each link and text a posting has had, with its first and last day.
--@include _valid
, days AS (
    SELECT title, company, city, state, date, link, text,
           lag(date) OVER w AS _previous, lag(link) OVER w AS _link, lag(text) OVER w AS _text
    FROM (SELECT *, row_number() OVER (PARTITION BY title, company, city, state, date ORDER BY job_number DESC) AS _n FROM keyed)
    WHERE _n = 1
    WINDOW w AS (PARTITION BY title, company, city, state ORDER BY date)
)
SELECT title, company, city, state, date AS valid_from,
       CAST(lead(date) OVER (PARTITION BY title, company, city, state ORDER BY date) - INTERVAL 1 DAY AS DATE) AS valid_to, link, text
FROM days
WHERE _previous IS NULL OR link IS DISTINCT FROM _link OR text IS DISTINCT FROM _text
