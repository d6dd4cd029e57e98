-- Display rows with the title linked to the posting.
--@include _valid
--@include _ranking
SELECT region, rank, '[' || title || '](https://jobs.example.test' || link || ')' AS title_link, company, date, city, state, score FROM ranked
