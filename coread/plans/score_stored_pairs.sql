WITH indexes AS (SELECT id, min(idx) AS idx FROM stored_keys WHERE kind = 'book' GROUP BY id)
SELECT request_id, book1, book2, a.idx AS index1, b.idx AS index2, coalesce(sim, 0) AS sim
FROM pair_requests
LEFT JOIN indexes a ON a.id = book1
LEFT JOIN indexes b ON b.id = book2
LEFT JOIN stored_pairs ON stored_pairs.index1 = a.idx AND stored_pairs.index2 = b.idx
