WITH varied AS (
    SELECT links.book, other AS neighbour, weight AS sim, name, author
    FROM links JOIN catalog ON other = catalog.book
    WHERE status <> 'offline'
    QUALIFY author = '' OR row_number() OVER (PARTITION BY links.book, author ORDER BY weight DESC, other) <= 2
)
SELECT book, row_number() OVER (PARTITION BY book ORDER BY sim DESC, neighbour)::INT AS pos,
       neighbour, sim, name, author
FROM varied
QUALIFY pos <= 10
