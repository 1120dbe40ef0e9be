SELECT chosen.book AS featured, others.book, coalesce(sim, 0) AS sim
FROM (FROM recent_books SEMI JOIN featured_books USING (book)) chosen
JOIN recent_books others ON true
LEFT JOIN recent_pairs ON book1 = chosen.book AND book2 = others.book
