WITH members AS (
    SELECT reader, book, pow(0.5, (DATE '2019-07-29' - max(ds)) / 14) AS weight,
           sqrt(sum(weight * weight) OVER (PARTITION BY book)) AS norm
    FROM reads
    WHERE ds BETWEEN DATE '2019-05-01' AND DATE '2019-07-29'
    GROUP BY reader, book
    QUALIFY count(*) OVER (PARTITION BY book) >= 10
)
SELECT a.book AS book1, b.book AS book2, sum(a.weight * b.weight) / (a.norm * b.norm) AS sim
FROM members a JOIN members b ON a.reader = b.reader AND a.book < b.book
GROUP BY book1, book2, a.norm, b.norm
