WITH old_lists AS (FROM window_neighbours WHERE run_date = DATE '2019-06-29'),
books AS (SELECT book FROM window_supported WHERE run_date = DATE '2019-06-29' UNION SELECT book FROM recent_books),
counts AS (
    SELECT book, count(old_lists.pos) AS n_old, count(new_lists.pos) AS n_new,
           count(old_lists.pos + new_lists.pos) AS n_kept
    FROM old_lists FULL JOIN recent_neighbours new_lists USING (book, neighbour) RIGHT JOIN books USING (book)
    GROUP BY book
)
SELECT *, n_kept / nullif(n_old + n_new - n_kept, 0) AS stability FROM counts
