,
clean AS (
    SELECT job_id, lower(regexp_replace(text, '[^A-Za-z]+', ' ', 'g')) AS c FROM postings
),
toks AS (
    SELECT job_id,
           CASE WHEN c IS NULL THEN []::VARCHAR[] WHEN c = '' THEN [''] WHEN c = ' ' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(c, ' $', ''), ' ') END AS t
    FROM clean
),
filt AS (
    SELECT job_id, list_filter(t, lambda x: NOT list_contains(__STOP_WORDS__, x)) AS t FROM toks
),
grams AS (
    SELECT job_id, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS g FROM filt
),
tf AS (
    SELECT job_id, CAST((('0x' || left(md5(g), 8))::BIGINT % 350) AS INTEGER) AS bucket, count(*) AS tf
    FROM grams GROUP BY ALL
),
n_docs AS (SELECT count(*) AS n FROM postings),
idf AS (
    SELECT bucket, count(*) AS df, ln((max(n_docs.n) + 1.0) / (count(*) + 1.0)) AS idf, max(n_docs.n) AS n_docs
    FROM tf, n_docs GROUP BY bucket
),
feat AS (
    SELECT job_id, bucket, tf, tf * idf AS weight FROM tf JOIN idf USING (bucket)
),
ex AS (
    SELECT e.exemplar_id, min(p.job_id) AS job_id, count(*) AS matches
    FROM exemplars e JOIN postings p ON p.title = e.title AND p.company = e.company AND p.state = e.state
    WHERE e.active GROUP BY e.exemplar_id
),
ex_jobs AS (SELECT DISTINCT job_id FROM ex),
exv AS (SELECT job_id, bucket, weight FROM feat WHERE job_id IN (SELECT job_id FROM ex_jobs)),
norms AS (SELECT job_id, sqrt(sum(weight * weight)) AS nrm FROM feat GROUP BY job_id),
dots AS (
    SELECT f.job_id, e.job_id AS ex_job, sum(f.weight * e.weight) AS dot
    FROM feat f JOIN exv e USING (bucket) GROUP BY ALL
),
pair_scores AS (
    SELECT p.job_id, x.job_id AS exemplar_job_id,
           CASE WHEN np.nrm > 0 AND ne.nrm > 0 THEN coalesce(d.dot, 0) / (np.nrm * ne.nrm) END AS cosine
    FROM postings p CROSS JOIN ex_jobs x
    LEFT JOIN norms np ON np.job_id = p.job_id
    LEFT JOIN norms ne ON ne.job_id = x.job_id
    LEFT JOIN dots d ON d.job_id = p.job_id AND d.ex_job = x.job_id
),
pair_pct AS (
    SELECT *, CAST(coalesce(floor(100 * cosine + 1e-9), 0) AS INTEGER) AS pct FROM pair_scores
),
scores AS (SELECT job_id, avg(pct) AS score FROM pair_pct GROUP BY job_id),
relevant AS (
    SELECT * FROM postings
    WHERE contains(title, 'Machine Learn') OR contains(title, 'ML') OR contains(title, 'Artificial Intel')
       OR contains(title, 'AI') OR contains(title, 'Statist') OR contains(title, 'Analytic')
       OR contains(title, 'Data Scientist') OR contains(title, 'Programmer') OR contains(title, 'Data Engin')
),
candidates AS (
    SELECT r.*, CASE WHEN state = 'NJ' THEN 'NY' ELSE state END AS region
    FROM relevant r
    WHERE r.date >= DATE '2024-03-31' - INTERVAL 14 DAY AND state IN ('CA', 'NY', 'NJ', 'WA', 'OR')
),
ranked AS (
    SELECT c.region,
           CAST(row_number() OVER (PARTITION BY c.region ORDER BY c.date DESC, s.score DESC, c.job_id) AS INTEGER) AS rank,
           c.job_id, c.title, c.company, c.date, c.city, c.state, c.link, s.score
    FROM candidates c JOIN scores s USING (job_id)
)
