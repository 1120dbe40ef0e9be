WITH members AS (
    SELECT userarea, reader, book, count(*) OVER (PARTITION BY userarea, book) AS n
    FROM reads
    WHERE ds BETWEEN DATE '2019-05-01' AND DATE '2019-07-29' AND userarea IN ('1', '2', '3')
    GROUP BY userarea, reader, book
),
neighbours AS (
    SELECT userarea, a.book, b.book AS neighbour, count(*) / (a.n + b.n - count(*)) AS sim
    FROM members a JOIN members b USING (userarea, reader)
    WHERE a.book <> b.book AND a.n >= 10 AND b.n >= 10
    GROUP BY userarea, a.book, b.book, a.n, b.n
    QUALIFY row_number() OVER (PARTITION BY userarea, a.book ORDER BY sim DESC, b.book) <= 20
),
shelves AS (
    SELECT reader, book
    FROM valid_changes
    WHERE changed_at < TIMESTAMP '2019-07-30'
    GROUP BY reader, book
    HAVING last(op ORDER BY changed_at, change_id) = 'add'
),
candidates AS (
    SELECT userarea, reader, neighbour AS book, sum(sim) AS score
    FROM (SELECT DISTINCT userarea, reader FROM members) JOIN shelves USING (reader) JOIN neighbours USING (userarea, book)
    GROUP BY userarea, reader, neighbour
)
SELECT userarea, reader,
       row_number() OVER (PARTITION BY userarea, reader ORDER BY round(score, 9) DESC, book)::INT AS pos, book, score
FROM candidates ANTI JOIN shelves USING (reader, book)
QUALIFY pos <= 10
