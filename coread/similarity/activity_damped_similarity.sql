WITH weighted AS (SELECT *, 1 / ln(1 + count(*) OVER (PARTITION BY reader)) AS weight FROM recent_members),
members AS (FROM weighted JOIN recent_books USING (book))
SELECT a.book AS book1, b.book AS book2, count(*) AS n_shared, sum(a.weight) / sqrt(a.n_readers * b.n_readers) AS sim
FROM members a JOIN members b ON a.reader = b.reader AND a.book < b.book
GROUP BY book1, book2, a.n_readers, b.n_readers
