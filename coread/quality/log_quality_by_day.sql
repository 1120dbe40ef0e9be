WITH calendar AS (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM read_log)
SELECT ds, count(line) AS n_lines,
       count(*) FILTER (NOT well_formed) AS n_short,
       count(*) FILTER (well_formed AND reader IS NULL) AS n_no_reader,
       count(reader) FILTER (book IS NULL) AS n_no_book,
       count(reader || book) AS n_reads,
       count(reader || book) FILTER (via_device) AS n_via_device,
       count(line) - count(DISTINCT line) AS n_repeats
FROM calendar LEFT JOIN resolved_events USING (ds)
GROUP BY ds
