WITH RECURSIVE connected (book, member) AS (
    SELECT book, book FROM linked_books
    UNION
    SELECT connected.book, other FROM connected JOIN links ON links.book = member AND weight >= 0.1
)
SELECT book, min(member) AS cluster_id, count(*) AS n_books FROM connected GROUP BY book
