SELECT book, count(*) AS n_readers, min(ds) AS first_ds, list(ds ORDER BY ds)[10] AS supported_ds
FROM (SELECT book, reader, min(ds) AS ds FROM reads GROUP BY book, reader)
GROUP BY book
HAVING n_readers >= 10
