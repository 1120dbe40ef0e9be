SELECT reader, pos, book, score, because_of
FROM window_lists
WHERE run_date = DATE '2019-07-29' AND n_days = 30 AND n_neighbours = 20
