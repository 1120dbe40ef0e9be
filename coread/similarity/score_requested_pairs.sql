SELECT request_id, book1, book2, coalesce(sim, 0) AS sim FROM pair_requests LEFT JOIN recent_pairs USING (book1, book2)
