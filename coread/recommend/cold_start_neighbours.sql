WITH pieces AS (SELECT DISTINCT book, unnest(string_split(attribute['tags'], ',')) AS tag FROM catalog),
tags AS (
    SELECT *, count(*) OVER (PARTITION BY book) AS n FROM pieces LEFT JOIN recent_books USING (book) WHERE tag <> ''
),
pairs AS (
    SELECT cold.book, warm.book AS neighbour, warm.n_readers, count(*) / (cold.n + warm.n - count(*)) AS tag_sim
    FROM tags cold JOIN tags warm USING (tag)
    WHERE cold.n_readers IS NULL AND warm.n_readers IS NOT NULL
    GROUP BY cold.book, warm.book, warm.n_readers, cold.n, warm.n
)
SELECT book, row_number() OVER (PARTITION BY book ORDER BY tag_sim DESC, n_readers DESC, neighbour)::INT AS pos,
       neighbour, tag_sim
FROM pairs
QUALIFY pos <= 10
