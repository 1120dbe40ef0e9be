WITH steps AS (
    SELECT book, lead(book) OVER (PARTITION BY reader ORDER BY min(opened_at), book) AS next_book
    FROM reads
    WHERE opened_at IS NOT NULL
    GROUP BY reader, book
)
SELECT book, next_book, count(*) AS n_readers, count(*) / sum(count(*)) OVER (PARTITION BY book) AS share
FROM steps
WHERE next_book IS NOT NULL
GROUP BY book, next_book
