SELECT reader, book, min(ds) AS first_ds, max(ds) AS last_ds, count(DISTINCT ds) AS n_days, count(*) AS n_reads
FROM reads
GROUP BY reader, book
