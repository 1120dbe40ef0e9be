SELECT run_date, book1 AS book, n_readers1 AS n_readers, count(*) - 1 AS n_similar,
       first(book2 ORDER BY sim DESC, book2) FILTER (book1 <> book2) AS best_book,
       max(sim) FILTER (book1 <> book2) AS best_sim
FROM window_pairs
WHERE n_days = 30 AND run_date BETWEEN DATE '2019-07-23' AND DATE '2019-07-29'
GROUP BY ALL
