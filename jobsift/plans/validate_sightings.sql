-- First broken rule per record; only a bad date makes it invalid.
WITH r AS (
    SELECT DISTINCT record_id, title, company, link, date, text FROM sightings
),
c AS (
    SELECT record_id,
      CASE WHEN NOT (coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
                     AND try_strptime(date, '%Y-%m-%d') IS NOT NULL) THEN 'bad_date'
           WHEN title IS NULL OR regexp_full_match(title, '[\s\x0b\x1c-\x1f\x85\p{Z}]*') THEN 'no_title'
           WHEN company IS NULL OR regexp_full_match(company, '[\s\x0b\x1c-\x1f\x85\p{Z}]*') THEN 'no_company'
           WHEN link IS NULL OR regexp_full_match(link, '[\s\x0b\x1c-\x1f\x85\p{Z}]*') THEN 'no_link'
           WHEN text IS NULL OR regexp_full_match(text, '[\s\x0b\x1c-\x1f\x85\p{Z}]*') THEN 'no_text'
           WHEN length(link) > 250 THEN 'long_link' END AS reason
    FROM r
)
SELECT record_id, reason, coalesce(reason <> 'bad_date', true) AS valid FROM c
