SELECT book, userarea, appid, count(*) AS n_reads, count(DISTINCT reader) AS n_readers
FROM recent_reads
GROUP BY CUBE (book, userarea, appid)
HAVING n_reads > 0
