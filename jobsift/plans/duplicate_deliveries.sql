-- Records delivered more than once.
SELECT record_id, count(*) AS copies, min(delivered_at) AS delivered_at
FROM sightings GROUP BY record_id HAVING count(*) > 1
