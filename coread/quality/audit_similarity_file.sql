WITH pairs AS (
    SELECT book1, book2, bool_or(good_score IS NULL) AS has_bad, count(DISTINCT good_score) AS n_scores,
           max(good_score) AS best
    FROM triples
    GROUP BY ALL
),
mirrors AS (SELECT book2 AS book1, book1 AS book2, best AS mirrored FROM pairs)
SELECT book1, book2, 'bad_score' AS problem FROM pairs WHERE has_bad
UNION ALL SELECT book1, book2, 'many_scores' FROM pairs WHERE n_scores > 1
UNION ALL SELECT book1, book2, 'no_mirror' FROM pairs ANTI JOIN mirrors USING (book1, book2)
UNION ALL SELECT book1, book2, 'asymmetric' FROM pairs JOIN mirrors USING (book1, book2) WHERE best <> mirrored
UNION ALL SELECT book1, book2, 'self_not_one' FROM pairs WHERE book1 = book2 AND best < 1
UNION ALL SELECT book, book, 'no_self'
          FROM (SELECT unnest([book1, book2]) AS book FROM pairs EXCEPT SELECT book1 FROM pairs WHERE book1 = book2)
