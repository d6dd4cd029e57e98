-- Each posting's latest valid sighting.
--@include _valid
SELECT title, company, city, state, date AS last_date, record_id AS last_record_id, link, text
FROM by_posting WHERE _from_last = 1
