WITH lags AS (SELECT ds, reader, ds - opened_at::DATE AS lag FROM reads)
SELECT ds,
       CASE WHEN lag IS NULL THEN 'invalid' WHEN lag < 0 THEN 'future' WHEN lag = 0 THEN 'same_day'
            WHEN lag = 1 THEN 'next_day' WHEN lag <= 7 THEN 'week' WHEN lag <= 30 THEN 'month'
            ELSE 'older' END AS lateness,
       count(*) AS n_reads, count(DISTINCT reader) AS n_readers,
       count(*) / sum(count(*)) OVER (PARTITION BY ds) AS share
FROM lags
GROUP BY ds, lateness
