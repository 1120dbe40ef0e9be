SELECT change_id, reader, book, changed_at AS added_at,
       min(opened_at) FILTER (opened_at >= changed_at AND opened_at < changed_at + INTERVAL 24 HOUR) AS first_read_at
FROM valid_changes LEFT JOIN reads USING (reader, book)
WHERE op = 'add'
GROUP BY change_id, reader, book, changed_at
