, last_days AS (SELECT job_number AS job_id, date AS last_date FROM by_posting WHERE _from_last = 1),
spans AS (SELECT region, title_class, date AS first_date, last_date FROM population JOIN last_days USING (job_id))
