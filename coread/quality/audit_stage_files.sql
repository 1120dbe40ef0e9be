WITH kinds (kind) AS (VALUES ('book'), ('reader')),
indexes AS (SELECT kind, idx, count(DISTINCT id) AS n_keys FROM entries GROUP BY ALL),
ids AS (SELECT kind, id, count(DISTINCT idx) AS n_indexes FROM entries GROUP BY ALL)
SELECT kind || '_map_lines' AS file_name, unnest(['bad_line', 'shared_index', 'shared_key', 'gap']) AS problem,
       unnest([
           (SELECT count(*) FROM stored_lines WHERE stored_lines.file_name = kinds.kind || '_map_lines')
               - (SELECT count(*) FROM entries WHERE kind = kinds.kind),
           (SELECT count(*) FROM indexes WHERE kind = kinds.kind AND n_keys > 1),
           (SELECT count(*) FROM ids WHERE kind = kinds.kind AND n_indexes > 1),
           coalesce((SELECT max(idx) + 1 - count(*) FROM indexes WHERE kind = kinds.kind), 0)
       ]) AS n
FROM kinds
UNION ALL
SELECT 'book_reader_lines', unnest(['bad_line', 'split_list', 'unknown_book', 'unknown_reader']),
       unnest([
           (SELECT count(*) FROM book_reader_lines) - (SELECT count(*) FROM list_lines),
           (SELECT count(*) FROM (SELECT 1 FROM list_lines GROUP BY book_index HAVING count(DISTINCT line) > 1)),
           (SELECT count(DISTINCT book_index) FROM list_lines
            WHERE book_index NOT IN (SELECT idx FROM entries WHERE kind = 'book')),
           (SELECT count(DISTINCT member) FROM stored_members
            WHERE NOT regexp_full_match(member, '[0-9]{1,18}')
               OR TRY_CAST(member AS BIGINT) NOT IN (SELECT idx FROM entries WHERE kind = 'reader'))
       ])
