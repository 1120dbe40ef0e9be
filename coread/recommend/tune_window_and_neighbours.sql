WITH targets AS (
    SELECT reader, book FROM reads
    WHERE reader IN (SELECT reader FROM reads WHERE ds < DATE '2019-07-23')
    GROUP BY reader, book
    HAVING min(ds) BETWEEN DATE '2019-07-23' AND DATE '2019-07-29'
),
settings AS (FROM (VALUES (7), (30), (60)) AS days (n_days), (VALUES (5), (20)) AS lengths (n_neighbours)),
hits AS (FROM window_lists JOIN targets USING (reader, book) WHERE run_date = DATE '2019-07-22'),
outcomes AS (
    SELECT n_days, n_neighbours, (SELECT count(*) FROM targets) AS n_targets, count(book) AS n_hits
    FROM settings LEFT JOIN hits USING (n_days, n_neighbours)
    GROUP BY n_days, n_neighbours
)
SELECT *, n_hits / nullif(n_targets, 0) AS recall,
       row_number() OVER (ORDER BY n_hits DESC, n_days, n_neighbours) = 1 AS is_best
FROM outcomes
