-- Postings: one row per (title, company, city, state) with first-seen date and
-- the latest sighting's job number, link and text.
--@include _valid
SELECT job_id, title, company, state, city, date, link, text FROM postings
