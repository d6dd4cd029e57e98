-- Postings first seen on or after 2024-03-31 minus 14 days.
--@include _valid
SELECT job_id, date, CAST(DATE '2024-03-31' - date AS INTEGER) AS age_days
FROM postings WHERE date >= DATE '2024-03-31' - INTERVAL 14 DAY
