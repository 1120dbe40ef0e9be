WITH members AS (
    SELECT reader, book, count(*) OVER (PARTITION BY book) AS n FROM reads GROUP BY reader, book QUALIFY n >= 10
)
SELECT a.book AS book1, b.book AS book2, a.n AS n_readers1, b.n AS n_readers2, count(*) AS n_shared,
       n_shared / (a.n + b.n - n_shared) AS sim
FROM members a JOIN members b ON a.reader = b.reader AND a.book < b.book
GROUP BY book1, book2, a.n, b.n
HAVING sim >= 0.5
