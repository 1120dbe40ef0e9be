WITH training AS (SELECT reader, book FROM window_members WHERE run_date = DATE '2019-07-22' AND n_days = 30),
targets AS (
    SELECT reader, book FROM window_members
    WHERE run_date = DATE '2019-07-29' AND n_days = 7 AND reader IN (SELECT reader FROM training)
    EXCEPT FROM training
),
chart AS (SELECT book, row_number() OVER (ORDER BY count(*) DESC, book) AS place FROM training GROUP BY book),
lists AS (
    SELECT 'neighbours' AS approach, reader, book, pos FROM window_lists
    WHERE run_date = DATE '2019-07-22' AND n_days = 30 AND n_neighbours = 20
    UNION ALL
    SELECT 'popular', reader, book, row_number() OVER (PARTITION BY reader ORDER BY place) AS pos
    FROM (SELECT reader, count(*) AS n_books FROM training GROUP BY reader)
    JOIN chart ON place <= n_books + 10
    ANTI JOIN training USING (reader, book)
    QUALIFY pos <= 10
),
approaches (approach) AS (VALUES ('neighbours'), ('popular')),
outcomes AS (
    SELECT approach, reader, count(*) AS n_targets, count(pos) AS n_hits, coalesce(sum(1 / log2(pos + 1)), 0) AS gain
    FROM (FROM approaches, targets) LEFT JOIN lists USING (approach, reader, book)
    GROUP BY approach, reader
)
SELECT approach, count(reader) AS n_readers, avg(sign(n_hits)) AS hit_rate, avg(n_hits / 10) AS precision_at_10,
       avg(n_hits / n_targets) AS recall_at_10,
       avg(gain / list_sum([1 / log2(pos + 1) FOR pos IN generate_series(1, least(n_targets, 10))])) AS ndcg_at_10
FROM approaches LEFT JOIN outcomes USING (approach)
GROUP BY approach
