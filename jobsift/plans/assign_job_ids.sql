-- Valid records numbered in (date, delivered_at, record_id) order.
--@include _valid
SELECT record_id, date, job_number FROM keyed
