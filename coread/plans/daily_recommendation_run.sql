SELECT DISTINCT book1 AS book, unnest([book1, book2]) AS element_book, sim
FROM recent_pairs
WHERE NOT contains(book1 || book2, chr(9))
