-- Shared prefix of the reference queries: valid sightings with posting keys and
-- job numbers. Not a query of its own.
WITH valid AS (
    SELECT DISTINCT record_id, delivered_at, title, company, location, link,
           CAST(date AS DATE) AS date, text
    FROM sightings
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
),
parts AS (
    SELECT *, string_split(regexp_replace(location, '\p{Nd}', '', 'g'), ',') AS _parts
    FROM valid
),
keyed AS (
    SELECT record_id, delivered_at, title, company, location, link, date, text,
           CASE WHEN location IS NOT NULL AND len(_parts) = 2
                THEN regexp_replace(_parts[1], '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')
                ELSE 'NA' END AS city,
           CASE WHEN location IS NOT NULL AND len(_parts) = 2
                THEN regexp_replace(_parts[2], '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')
                ELSE 'NA' END AS state,
           row_number() OVER (ORDER BY date, delivered_at, record_id) AS job_number
    FROM parts
),
by_posting AS (
    SELECT *,
           row_number() OVER (PARTITION BY title, company, city, state ORDER BY job_number DESC) AS _from_last,
           min(date) OVER (PARTITION BY title, company, city, state) AS first_date
    FROM keyed
),
postings AS (
    SELECT job_number AS job_id, title, company, state, city, first_date AS date, link, text
    FROM by_posting WHERE _from_last = 1
)
