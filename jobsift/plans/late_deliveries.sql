-- Valid records delivered one or more UTC days after their crawl date.
--@include _valid
SELECT record_id, date, delivered_at, CAST(CAST(timezone('UTC', delivered_at) AS DATE) - date AS INTEGER) AS lag_days
FROM valid WHERE CAST(timezone('UTC', delivered_at) AS DATE) - date >= 1
