WITH settings AS (
    FROM (VALUES (7), (30), (90)) AS days (n_days), (VALUES (5), (10), (20), (50)) AS sizes (min_readers)
),
kept AS (
    SELECT n_days, min_readers, reader, book
    FROM window_members NATURAL JOIN window_sizes NATURAL JOIN settings
    WHERE run_date = DATE '2019-07-29' AND n_readers >= min_readers
),
pair_counts AS (
    SELECT n_days, min_readers, count(DISTINCT (a.book, b.book)) AS n
    FROM kept a JOIN kept b USING (n_days, min_readers, reader)
    WHERE a.book < b.book
    GROUP BY ALL
)
SELECT n_days, min_readers, count(DISTINCT book) AS n_books, count(DISTINCT reader) AS n_readers,
       count(book) AS n_memberships, coalesce(max(n), 0) AS n_book_pairs
FROM settings NATURAL LEFT JOIN kept NATURAL LEFT JOIN pair_counts
GROUP BY ALL
