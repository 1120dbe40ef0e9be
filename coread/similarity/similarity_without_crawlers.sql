WITH plausible AS (FROM recent_members QUALIFY count(*) OVER (PARTITION BY reader) <= 100),
members AS (SELECT *, count(*) OVER (PARTITION BY book) AS n FROM plausible QUALIFY n >= 10)
SELECT a.book AS book1, b.book AS book2, count(*) AS n_shared, n_shared / (a.n + b.n - n_shared) AS sim
FROM members a JOIN members b ON a.reader = b.reader AND a.book < b.book
GROUP BY book1, book2, a.n, b.n
