WITH RECURSIVE lists AS (FROM links QUALIFY row_number() OVER (PARTITION BY book ORDER BY weight DESC, other) <= 10),
reached (book, hops, start_book) USING KEY (book) AS (
    SELECT book, 0, book FROM linked_books SEMI JOIN featured_books USING (book)
    UNION ALL
    SELECT other, min(hops) + 1, min(start_book)
    FROM reached JOIN lists USING (book)
    WHERE other NOT IN (SELECT book FROM recurring.reached)
    GROUP BY other
)
SELECT book, hops, start_book FROM linked_books LEFT JOIN reached USING (book)
