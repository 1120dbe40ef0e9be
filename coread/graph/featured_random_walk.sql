WITH RECURSIVE moves AS (
    SELECT book, other, 0.85 * weight / sum(weight) OVER (PARTITION BY book) AS chance FROM links
    UNION ALL
    SELECT book, book, 0 FROM linked_books
),
walk (step, featured, book, probability) AS (
    SELECT 0, book, book, 1::DOUBLE FROM linked_books SEMI JOIN featured_books USING (book)
    UNION ALL
    SELECT step + 1, featured, other, sum(probability * chance) + if(other = featured, 0.15, 0)
    FROM walk JOIN moves USING (book)
    WHERE step < 10
    GROUP BY step, featured, other
)
SELECT featured, row_number() OVER (PARTITION BY featured ORDER BY round(probability, 12) DESC, book)::INT AS pos,
       book, probability
FROM walk
WHERE step = 10 AND book <> featured AND probability > 0
QUALIFY pos <= 50
