WITH depths AS (
    SELECT reader, book, count(DISTINCT chapter) AS depth,
           sum(depth) OVER (PARTITION BY book) AS total
    FROM recent_reads JOIN recent_books USING (book)
    GROUP BY reader, book
)
SELECT a.book AS book1, b.book AS book2,
       sum(least(a.depth, b.depth)) / (a.total + b.total - sum(least(a.depth, b.depth))) AS sim
FROM depths a JOIN depths b ON a.reader = b.reader AND a.book < b.book
GROUP BY book1, book2, a.total, b.total
