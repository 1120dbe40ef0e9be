WITH RECURSIVE labelled (book, category, round_no) USING KEY (book) AS (
    SELECT book, category, 0 FROM catalog WHERE category <> ''
    UNION ALL
    SELECT other, first(category ORDER BY vote DESC, category), min(round_no) + 1
    FROM (SELECT other, category, round_no, round(sum(weight), 9) AS vote
          FROM labelled JOIN links USING (book)
          WHERE weight >= 0.1 AND other NOT IN (SELECT book FROM recurring.labelled)
          GROUP BY other, category, round_no)
    GROUP BY other
)
SELECT book, category, round_no FROM linked_books LEFT JOIN labelled USING (book)
