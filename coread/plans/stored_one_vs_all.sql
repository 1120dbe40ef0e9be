WITH lists AS (
    SELECT DISTINCT book_index, id AS book FROM kept_members LEFT JOIN stored_keys ON kind = 'book' AND idx = book_index
)
SELECT chosen.book_index AS featured_index, chosen.book AS featured, other.book_index, other.book, coalesce(sim, 0) AS sim
FROM lists chosen
CROSS JOIN lists other
LEFT JOIN stored_pairs ON index1 = chosen.book_index AND index2 = other.book_index
WHERE chosen.book IN (SELECT book FROM featured_books)
