SELECT kind, id, min(ds) AS first_ds, row_number() OVER (PARTITION BY kind ORDER BY first_ds, id) - 1 AS idx
FROM (SELECT unnest(['reader', 'book']) AS kind, unnest([reader, book]) AS id, ds FROM reads)
GROUP BY kind, id
