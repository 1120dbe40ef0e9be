SELECT book_index, member AS reader_index, books.id AS book, readers.id AS reader
FROM stored_members
LEFT JOIN (FROM stored_keys WHERE kind = 'book') books ON books.idx = book_index
LEFT JOIN (FROM stored_keys WHERE kind = 'reader') readers
    ON readers.idx = TRY_CAST(regexp_extract(member, '^[0-9]{1,18}$') AS BIGINT)
