WITH shelves AS (
    SELECT reader, book
    FROM valid_changes
    WHERE changed_at < TIMESTAMP '2019-07-30'
    GROUP BY reader, book
    HAVING last(op ORDER BY changed_at, change_id) = 'add'
),
candidates AS (
    SELECT reader, neighbour AS book, sum(sim) AS score, count(*) AS n_sources
    FROM shelves JOIN recent_neighbours USING (book)
    GROUP BY reader, neighbour
)
SELECT reader, row_number() OVER (PARTITION BY reader ORDER BY round(score, 9) DESC, book)::INT AS pos,
       book, score, n_sources
FROM candidates ANTI JOIN shelves USING (reader, book)
QUALIFY pos <= 10
