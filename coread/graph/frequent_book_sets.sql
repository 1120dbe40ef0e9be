WITH RECURSIVE members AS MATERIALIZED (SELECT reader, book FROM recent_members JOIN recent_books USING (book)),
read_together (books, reader) AS (
    SELECT [book], reader FROM members
    UNION ALL
    SELECT list_append(books, book), reader
    FROM read_together JOIN members USING (reader)
    WHERE book > books[-1]
    QUALIFY count(*) OVER (PARTITION BY books, book) >= 10
)
SELECT books, len(books)::INT AS n_books, count(*) AS n_readers FROM read_together WHERE n_books > 1 GROUP BY books
