WITH loads AS (
    SELECT reader, count(*) AS n_books, n_books * (n_books - 1) // 2 AS n_pairs
    FROM recent_members JOIN recent_books USING (book)
    GROUP BY reader
    HAVING n_books > 1
)
SELECT row_number() OVER heaviest::INT AS pos, *, n_pairs / sum(n_pairs) OVER () AS share,
       sum(n_pairs) OVER heaviest / sum(n_pairs) OVER () AS running_share
FROM loads
WINDOW heaviest AS (ORDER BY n_pairs DESC, reader)
QUALIFY pos <= 100
