,
grid AS (
    SELECT s.series, o.date, count(p.job_id) AS n
    FROM series s CROSS JOIN observed o
    LEFT JOIN population p ON p.date = o.date AND p.title_class = s.series
    GROUP BY s.series, o.date
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY date) AS t FROM grid),
smoothed AS (
    SELECT a.series, a.date, a.n,
           sum(b.n * pow(0.75, a.t - b.t)) / sum(pow(0.75, a.t - b.t)) AS ewma
    FROM numbered a JOIN numbered b ON a.series = b.series AND b.t <= a.t
    GROUP BY a.series, a.date, a.n
)
SELECT series, date, n, ewma FROM smoothed
