WITH RECURSIVE peeled (step, reader, book, n_readers, n_books) AS (
    SELECT 0, reader, book, count(*) OVER (PARTITION BY book), count(*) OVER (PARTITION BY reader) FROM recent_members
    UNION ALL
    SELECT step + 1, reader, book, count(*) OVER (PARTITION BY book), count(*) OVER (PARTITION BY reader)
    FROM (FROM peeled QUALIFY bool_or(n_readers < 10 OR n_books < 3) OVER ())
    WHERE n_readers >= 10 AND n_books >= 3
)
SELECT reader, book, n_readers, n_books
FROM peeled
QUALIFY bool_and(n_readers >= 10 AND n_books >= 3) OVER (PARTITION BY step)
