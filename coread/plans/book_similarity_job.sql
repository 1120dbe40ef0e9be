SELECT index1, index2, a.id AS book1, b.id AS book2, sim
FROM stored_pairs
JOIN stored_keys a ON a.kind = 'book' AND a.idx = index1
JOIN stored_keys b ON b.kind = 'book' AND b.idx = index2
