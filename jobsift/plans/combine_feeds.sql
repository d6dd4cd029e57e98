-- The log (copies kept) plus the good delivery lines.
WITH l AS (
    SELECT line_id, body, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS good
    FROM sighting_lines
),
g AS (
    SELECT line_id,
           CASE WHEN good THEN json_extract_string(body, '$.title') END AS title,
           CASE WHEN good THEN json_extract_string(body, '$.company') END AS company,
           CASE WHEN good THEN json_extract_string(body, '$.location') END AS location,
           CASE WHEN good THEN json_extract_string(body, '$.link') END AS link,
           CASE WHEN good THEN json_extract_string(body, '$.date') END AS date,
           CASE WHEN good THEN json_extract_string(body, '$.text') END AS text,
           good
    FROM l
)
SELECT 'log' AS source, record_id AS source_id, title, company, location, link, date, text FROM sightings
UNION ALL
SELECT 'lines', line_id, title, company, location, link, date, text FROM g WHERE good
