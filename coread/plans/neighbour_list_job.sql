SELECT book, list(DISTINCT element ORDER BY element) AS elements, count(DISTINCT element) AS n_elements
FROM (SELECT unnest([book1, book2]) AS book, unnest([book2, book1]) || '|' || score AS element
      FROM triples
      WHERE book1 <> book2)
GROUP BY book
