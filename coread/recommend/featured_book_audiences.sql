WITH scores AS (
    SELECT book1 AS book, reader, sum(sim) AS score
    FROM recent_pairs JOIN recent_members ON book2 = recent_members.book
    WHERE book1 IN (SELECT book FROM featured_books)
    GROUP BY book1, reader
)
SELECT book AS featured, row_number() OVER (PARTITION BY book ORDER BY round(score, 9) DESC, reader)::INT AS pos,
       reader, score
FROM scores ANTI JOIN recent_members USING (reader, book)
QUALIFY pos <= 1000
