WITH opened AS (SELECT reader, book, received_at FROM reads WHERE received_at IS NOT NULL),
latest AS (SELECT reader, first(book ORDER BY received_at DESC, book) AS current_book FROM opened GROUP BY reader),
offers AS (
    SELECT reader, current_book, other AS book, weight AS sim FROM latest JOIN links ON links.book = current_book
)
SELECT reader, row_number() OVER (PARTITION BY reader ORDER BY sim DESC, book)::INT AS pos, current_book, book, sim
FROM offers ANTI JOIN opened USING (reader, book)
QUALIFY pos <= 5
