-- Postings that hold every word of a search's role, by BM25 score.
--@include _valid
, split AS (
    SELECT job_id, list_filter(string_split(lower(regexp_replace(coalesce(title, '') || ' ' || coalesce(text, ''), '[^A-Za-z]+', ' ', 'g')), ' '), lambda w: w <> '') AS words
    FROM postings
),
entries AS (SELECT job_id, len(words) AS length, unnest(words) AS word FROM split),
counted AS (SELECT job_id, length, word, count(*) AS tf FROM entries GROUP BY ALL),
frequencies AS (SELECT word, count(*) AS df FROM counted GROUP BY word),
asked AS (
    SELECT role, len(words) AS n, unnest(words) AS word
    FROM (SELECT DISTINCT role, list_distinct(list_filter(string_split(lower(regexp_replace(role, '[^A-Za-z]+', ' ', 'g')), ' '), lambda w: w <> '')) AS words FROM searches)
),
scored AS (
    SELECT role, job_id, sum(ln(1 + ((SELECT count(*) FROM split) - df + 0.5) / (df + 0.5)) * 2.2 * tf
                             / (tf + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(words)) FROM split)))) AS score
    FROM asked JOIN counted USING (word) JOIN frequencies USING (word)
    GROUP BY role, job_id, n HAVING count(*) = n
)
SELECT role, row_number() OVER (PARTITION BY role ORDER BY round(score, 6) DESC, job_id) AS rank, job_id, score FROM scored
