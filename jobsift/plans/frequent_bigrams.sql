-- The 50 bigrams present in the most postings.
--@include _valid
--@include _ranking
, per_doc AS (SELECT DISTINCT job_id, g FROM grams),
bdf AS (SELECT g AS bigram, count(*) AS df FROM per_doc GROUP BY g)
SELECT CAST(row_number() OVER (ORDER BY df DESC, bigram) AS INTEGER) AS rank, bigram, df,
       df / (SELECT n FROM n_docs) AS share
FROM bdf QUALIFY rank <= 50
