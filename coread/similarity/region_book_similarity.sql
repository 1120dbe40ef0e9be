WITH members AS (
    SELECT userarea, reader, book, count(*) OVER (PARTITION BY userarea, book) AS n
    FROM reads
    WHERE ds BETWEEN DATE '2019-05-01' AND DATE '2019-07-29' AND userarea IN ('1', '2', '3')
    GROUP BY userarea, reader, book
    QUALIFY n >= 10
)
SELECT userarea, a.book AS book1, b.book AS book2, count(*) / (a.n + b.n - count(*)) AS sim
FROM members a JOIN members b USING (userarea, reader)
GROUP BY userarea, book1, book2, a.n, b.n
