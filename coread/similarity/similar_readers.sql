WITH members AS (SELECT *, count(*) OVER (PARTITION BY reader) AS n FROM recent_members QUALIFY n >= 10)
SELECT a.reader AS reader1, b.reader AS reader2, count(*) AS n_shared, n_shared / (a.n + b.n - n_shared) AS sim
FROM members a JOIN members b ON a.book = b.book AND a.reader < b.reader
GROUP BY reader1, reader2, a.n, b.n
HAVING sim >= 0.5
