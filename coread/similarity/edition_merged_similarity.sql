WITH titles AS (
    SELECT book, translate(COLUMNS(['name', 'author']), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz')
    FROM catalog
),
works AS (
    SELECT book, min(book) OVER (PARTITION BY name, author) AS work FROM titles WHERE name <> '' AND author <> ''
),
pooled AS (SELECT DISTINCT reader, coalesce(work, book) AS work FROM recent_members LEFT JOIN works USING (book)),
members AS (SELECT *, count(*) OVER (PARTITION BY work) AS n FROM pooled QUALIFY n >= 10)
SELECT a.work AS work1, b.work AS work2, count(*) / (a.n + b.n - count(*)) AS sim
FROM members a JOIN members b ON a.reader = b.reader AND a.work < b.work
GROUP BY work1, work2, a.n, b.n
