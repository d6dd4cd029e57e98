-- Distinct non-null companies of postings, numbered in byte order.
--@include _valid
SELECT row_number() OVER (ORDER BY company COLLATE "C") AS company_id, company, count(*) AS postings, min(date) AS first_date
FROM postings WHERE company IS NOT NULL GROUP BY company
