SELECT book, row_number() OVER (ORDER BY book) - 1 AS book_index, list(reader ORDER BY reader) AS readers,
       count(*) AS n_readers
FROM recent_members
GROUP BY book
