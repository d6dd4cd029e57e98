-- Document frequency and IDF of each present bucket.
--@include _valid
--@include _ranking
SELECT bucket, df, idf, n_docs FROM idf
