WITH pauses AS (
    SELECT reader, book, opened_at,
           epoch(opened_at) - lag(epoch(opened_at)) OVER (PARTITION BY reader ORDER BY opened_at) AS pause
    FROM reads
    WHERE opened_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY reader ORDER BY opened_at) AS session FROM pauses
)
SELECT reader, min(opened_at) AS started_at, max(opened_at) AS ended_at, count(*) AS n_reads,
       list(DISTINCT book ORDER BY book) AS books
FROM numbered
GROUP BY reader, session
