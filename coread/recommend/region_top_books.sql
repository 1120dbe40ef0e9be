WITH charts AS (
    SELECT ds >= DATE '2019-07-23' AS is_current, userarea, book, count(DISTINCT reader) AS n_readers,
           row_number() OVER (PARTITION BY is_current, userarea ORDER BY n_readers DESC, book) AS pos
    FROM reads
    WHERE ds BETWEEN DATE '2019-07-16' AND DATE '2019-07-29' AND userarea IN ('1', '2', '3')
    GROUP BY is_current, userarea, book
)
SELECT userarea, this_week.pos::INT AS pos, book, this_week.n_readers, last_week.pos AS last_pos,
       coalesce(last_week.n_readers, 0) AS last_readers
FROM (FROM charts WHERE is_current AND pos <= 50) this_week
LEFT JOIN (FROM charts WHERE NOT is_current) last_week USING (userarea, book)
