SELECT reader, book, changed_at AS added_at, change_id
FROM valid_changes
QUALIFY row_number() OVER (PARTITION BY reader, book ORDER BY changed_at DESC, change_id DESC) = 1 AND op = 'add'
