-- Every delivery line parsed, with a reason when it is not a usable record.
WITH l AS (
    SELECT line_id, path, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS good
    FROM sighting_lines
),
f AS (
    SELECT line_id, path, good,
           CASE WHEN good THEN json_extract_string(body, '$.title') END AS title,
           CASE WHEN good THEN json_extract_string(body, '$.company') END AS company,
           CASE WHEN good THEN json_extract_string(body, '$.location') END AS location,
           CASE WHEN good THEN json_extract_string(body, '$.link') END AS link,
           CASE WHEN good THEN json_extract_string(body, '$.date') END AS date,
           CASE WHEN good THEN json_extract_string(body, '$.text') END AS text
    FROM l
),
d AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d
    FROM f
)
SELECT line_id, path, strptime(substr(path, 6, 13), '%Y/%m/%d/%H') AS delivered_hour,
       title, company, location, link, d AS date, text,
       CASE WHEN NOT good THEN 'not_json' WHEN d IS NULL THEN 'bad_date' END AS reason
FROM d
