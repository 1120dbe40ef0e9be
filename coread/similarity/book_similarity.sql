SELECT book1, book2, n_shared, sim FROM recent_pairs
