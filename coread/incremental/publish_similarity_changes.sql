SELECT book1, book2,
       CASE WHEN old_sim IS NULL THEN 'insert' WHEN new_sim IS NULL THEN 'delete'
            WHEN old_sim = new_sim THEN 'keep' ELSE 'update' END AS change_kind,
       old_sim, new_sim
FROM (SELECT book AS book1, other AS book2, weight AS old_sim FROM links)
FULL JOIN (SELECT book1, book2, sim AS new_sim FROM recent_pairs) USING (book1, book2)
WHERE book1 < book2
