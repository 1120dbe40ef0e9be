WITH members AS (
    SELECT reader, author, count(*) OVER (PARTITION BY author) AS n
    FROM recent_members JOIN catalog USING (book)
    WHERE author <> ''
    GROUP BY reader, author
    QUALIFY n >= 10
),
pairs AS (
    SELECT a.author, b.author AS neighbour, count(*) / (a.n + b.n - count(*)) AS sim
    FROM members a JOIN members b ON a.reader = b.reader AND a.author <> b.author
    GROUP BY a.author, b.author, a.n, b.n
)
SELECT author, row_number() OVER (PARTITION BY author ORDER BY sim DESC, neighbour)::INT AS pos, neighbour, sim
FROM pairs
QUALIFY pos <= 10
