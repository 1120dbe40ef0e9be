-- The terms that the plain SQL of the named queries is written in. Times are in UTC.
WITH RECURSIVE
split_lines AS (
    SELECT ds, line, string_split(line, chr(1)) AS parts, len(parts) >= 23 AS well_formed,
           list_reverse([string_split(pair, chr(3)) FOR pair IN string_split(parts[22], chr(2))]) AS pairs
    FROM read_log
),
-- Names and texts by precedence: the first occurrence of a name is the one that counts.
named_parts AS (
    SELECT ds, line, well_formed,
           ['server_time']
               || [regexp_replace(pair[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR pair IN pairs]
               || ['os', 'phone_udid2', 'phone_softversion', 'last_cpid', 'package_name', 'appkey', 'sdk_version',
                   'cpid', 'currentnetworktype', 'type', 'phone_imei', 'phone_apn', 'phone_udid', 'gatewayip',
                   'phone_mac', 'phone_imsi', 'phone_city', 'src_code', 'status', 'time', 'event_id'] AS names,
           if(well_formed, [parts[23]] || [coalesce(pair[2], '') FOR pair IN pairs] || parts[1:21], []) AS texts
    FROM split_lines
),
events AS (
    SELECT ds, line, well_formed, coalesce(COLUMNS(* EXCLUDE (ds, line, well_formed)), '')
    FROM (SELECT ds, line, well_formed,
                 texts[list_position(names, 'uid')] AS uid, texts[list_position(names, 'appudid')] AS appudid,
                 texts[list_position(names, 'gid')] AS gid, texts[list_position(names, 'chapter')] AS chapter,
                 texts[list_position(names, 'appid')] AS appid, texts[list_position(names, 'userarea')] AS userarea,
                 texts[list_position(names, 'phone_udid')] AS phone_udid,
                 texts[list_position(names, 'event_id')] AS event_id, texts[list_position(names, 'origin')] AS origin,
                 texts[list_position(names, 'time')] AS client_time, texts[1] AS server_time
          FROM named_parts)
),
resolved_events AS (
    SELECT *, uid IN ('', '0', '-1') AS via_device,
           CASE WHEN NOT via_device THEN uid WHEN appudid NOT IN ('', '0', '-1') THEN appudid END AS reader,
           CASE WHEN gid NOT IN ('', '0', '-1') THEN 'i_' || gid END AS book,
           [CASE WHEN strftime(try_strptime(clock, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = clock
                      AND clock BETWEEN '1970' AND '9999-99' THEN try_strptime(clock, '%Y-%m-%d %H:%M:%S') END
            FOR clock IN [client_time, server_time]] AS clocks
    FROM events
),
reads AS (
    SELECT * EXCLUDE (line, clocks), clocks[1] AS opened_at, clocks[2] AS received_at
    FROM resolved_events
    WHERE reader IS NOT NULL AND book IS NOT NULL
),

-- The model, for every window that some query uses.
windows (run_date, n_days) AS (
    SELECT DATE '2019-07-29' - back::INT, 30 FROM range(-1, 8) AS offsets (back)
    UNION ALL
    VALUES (DATE '2019-06-29', 30), (DATE '2019-07-22', 7), (DATE '2019-07-22', 60),
           (DATE '2019-07-29', 7), (DATE '2019-07-29', 90)
),
window_members AS (
    SELECT DISTINCT run_date, n_days, reader, book FROM windows JOIN reads ON ds > run_date - n_days AND ds <= run_date
),
window_sizes AS (SELECT run_date, n_days, book, count(*) AS n_readers FROM window_members GROUP BY ALL),
window_supported AS (SELECT * FROM window_members NATURAL JOIN window_sizes WHERE n_readers >= 10),
window_pairs AS NOT MATERIALIZED (
    SELECT run_date, n_days, a.book AS book1, b.book AS book2, a.n_readers AS n_readers1, b.n_readers AS n_readers2,
           count(*) AS n_shared, n_shared / (n_readers1 + n_readers2 - n_shared) AS sim
    FROM window_supported a JOIN window_supported b USING (run_date, n_days, reader)
    GROUP BY 1, 2, 3, 4, 5, 6
),
window_neighbours AS NOT MATERIALIZED (
    SELECT run_date, n_days, book1 AS book,
           row_number() OVER (PARTITION BY run_date, n_days, book1 ORDER BY sim DESC, book2)::INT AS pos,
           book2 AS neighbour, n_shared, sim
    FROM window_pairs
    WHERE book1 <> book2
    QUALIFY pos <= 20
),
window_candidates AS NOT MATERIALIZED (
    SELECT run_date, n_days, n_neighbours, reader, neighbour AS book, sum(sim) AS score,
           first(source.book ORDER BY sim DESC, source.book) AS because_of
    FROM window_members source
    JOIN window_neighbours USING (run_date, n_days, book)
    JOIN (VALUES (5), (20)) AS lengths (n_neighbours) ON pos <= n_neighbours
    GROUP BY 1, 2, 3, 4, 5
),
window_lists AS NOT MATERIALIZED (
    SELECT *, row_number() OVER (
               PARTITION BY run_date, n_days, n_neighbours, reader ORDER BY round(score, 9) DESC, book)::INT AS pos
    FROM window_candidates ANTI JOIN window_members USING (run_date, n_days, reader, book)
    QUALIFY pos <= 10
),
recent_reads AS (SELECT * FROM reads WHERE ds BETWEEN DATE '2019-06-30' AND DATE '2019-07-29'),
recent_members AS (SELECT DISTINCT reader, book FROM recent_reads),
recent_books AS (SELECT book, count(*) AS n_readers FROM recent_members GROUP BY book HAVING n_readers >= 10),
recent_pairs AS (
    SELECT * EXCLUDE (run_date, n_days) FROM window_pairs WHERE run_date = DATE '2019-07-29' AND n_days = 30
),
recent_neighbours AS (
    SELECT * EXCLUDE (run_date, n_days) FROM window_neighbours WHERE run_date = DATE '2019-07-29' AND n_days = 30
),

split_exports AS (
    SELECT ds, line, string_split(line, chr(9)) AS parts,
           list_reverse([regexp_replace(parts[i], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                         FOR i IN range(2, len(parts), 2)]) AS names,
           list_reverse([parts[i + 1] FOR i IN range(2, len(parts), 2)]) AS texts
    FROM book_lines
),
exports AS (
    SELECT ds, line, parts[1] AS book,
           map_from_entries([(name, texts[list_position(names, name)]) FOR name IN list_sort(list_distinct(names))])
               AS attribute
    FROM split_exports
),
catalog AS (
    SELECT book, attribute, coalesce(attribute['name'], '') AS name, coalesce(attribute['author'], '') AS author,
           coalesce(attribute['category'], '') AS category, coalesce(attribute['status'], '') AS status,
           min(ds) OVER (PARTITION BY book) AS first_ds, ds AS last_ds
    FROM exports
    WHERE book <> ''
    QUALIFY row_number() OVER (PARTITION BY book ORDER BY ds DESC, line DESC) = 1
),

valid_changes AS (
    SELECT DISTINCT change_id, op, make_timestamp(epoch_us(changed_at)) AS changed_at, 'i_' || gid AS book,
           CASE WHEN uid NOT IN ('', '0', '-1') THEN uid WHEN appudid NOT IN ('', '0', '-1') THEN appudid END AS reader
    FROM shelf_changes
    WHERE reader IS NOT NULL AND gid NOT IN ('', '0', '-1') AND changed_at IS NOT NULL AND op IN ('add', 'remove')
),

stored_lines AS (
    SELECT file_name, line, string_split(rtrim(line, chr(9)), chr(9)) AS parts
    FROM (SELECT 'book_map_lines' AS file_name, line FROM book_map_lines
          UNION ALL SELECT 'reader_map_lines', line FROM reader_map_lines
          UNION ALL SELECT 'book_reader_lines', line FROM book_reader_lines
          UNION ALL SELECT 'similarity_lines', line FROM similarity_lines)
),
entries AS (
    SELECT replace(file_name, '_map_lines', '') AS kind, parts[1] AS id, TRY_CAST(parts[2] AS BIGINT) AS idx
    FROM stored_lines
    WHERE file_name LIKE '%map_lines' AND len(parts) = 2 AND regexp_full_match(parts[2], '[0-9]{1,18}')
),
stored_keys AS (SELECT kind, idx, min(id) AS id FROM entries GROUP BY ALL),
list_lines AS (
    SELECT line, TRY_CAST(parts[1] AS BIGINT) AS book_index, string_split(parts[2], '{]') AS members
    FROM stored_lines
    WHERE file_name = 'book_reader_lines' AND len(parts) >= 2 AND regexp_full_match(parts[1], '[0-9]{1,18}')
),
stored_members AS (
    SELECT DISTINCT * FROM (SELECT book_index, unnest(members) AS member FROM list_lines) WHERE member <> ''
),
kept_members AS (SELECT *, count(*) OVER (PARTITION BY book_index) AS n FROM stored_members QUALIFY n >= 10),
stored_pairs AS (
    SELECT a.book_index AS index1, b.book_index AS index2, count(*) / (a.n + b.n - count(*)) AS sim
    FROM kept_members a JOIN kept_members b USING (member)
    GROUP BY index1, index2, a.n, b.n
),
triples AS (
    SELECT parts[1] AS book1, parts[2] AS book2, parts[3] AS score,
           CASE WHEN regexp_full_match(score, '[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                     AND TRY_CAST(score AS DOUBLE) > 0 AND TRY_CAST(score AS DOUBLE) <= 1
                THEN TRY_CAST(score AS DOUBLE) END AS good_score
    FROM stored_lines
    WHERE file_name = 'similarity_lines' AND len(parts) = 3
),
-- Every link in both directions.
links AS (
    SELECT book, other, max(good_score) AS weight
    FROM (SELECT unnest([book1, book2]) AS book, unnest([book2, book1]) AS other, good_score FROM triples)
    WHERE book <> other AND book <> '' AND other <> '' AND good_score IS NOT NULL
    GROUP BY ALL
),
linked_books AS (SELECT DISTINCT book FROM links)
