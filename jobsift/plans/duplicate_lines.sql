-- Non-empty bodies delivered two or more times.
SELECT min(line_id) AS first_line_id, count(*) AS copies, list_sort(list(DISTINCT path)) AS paths
FROM sighting_lines WHERE body <> '' GROUP BY body HAVING count(*) >= 2
