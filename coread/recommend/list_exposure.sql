WITH offers AS (SELECT DISTINCT reader, neighbour AS book FROM recent_members JOIN recent_neighbours USING (book)),
reached AS (SELECT book, count(*) AS n FROM offers ANTI JOIN recent_members USING (reader, book) GROUP BY book),
listings AS (SELECT neighbour AS book, count(*) AS n, min(pos) AS best_pos FROM recent_neighbours GROUP BY neighbour)
SELECT book, n_readers, coalesce(listings.n, 0) AS n_lists, best_pos, coalesce(reached.n, 0) AS new_audience
FROM recent_books LEFT JOIN listings USING (book) LEFT JOIN reached USING (book)
