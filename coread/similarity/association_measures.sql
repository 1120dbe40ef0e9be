SELECT book1, book2, n_shared, sim AS jaccard, n_shared / sqrt(n_readers1 * n_readers2) AS cosine,
       n_shared / least(n_readers1, n_readers2) AS overlap,
       n_shared / n_readers1 AS confidence12, n_shared / n_readers2 AS confidence21,
       n_shared * (SELECT count(DISTINCT reader) FROM recent_members) / (n_readers1 * n_readers2) AS lift
FROM recent_pairs
WHERE book1 < book2
