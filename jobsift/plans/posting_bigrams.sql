-- Tokens without stop words and ordered bigrams of each posting.
--@include _valid
--@include _ranking
SELECT job_id, t AS tokens, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) AS bigrams FROM filt
