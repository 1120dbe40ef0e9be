SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx
FROM (SELECT DISTINCT unnest(['reader', 'book']) AS kind, unnest([reader, book]) AS id FROM reads)
