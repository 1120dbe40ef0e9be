SELECT book, list(DISTINCT element ORDER BY element) AS elements, count(DISTINCT element) AS n_elements
FROM (SELECT unnest([book1, book1, book2, book2]) AS book,
             unnest([book1, book2, book1, book2]) || '|' || score AS element
      FROM triples)
GROUP BY book
