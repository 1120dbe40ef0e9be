WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(back) AS window_start, book,
           count(DISTINCT reader) AS n_readers
    FROM reads, (VALUES (0), (6), (12), (18)) AS offsets (back)
    WHERE received_at IS NOT NULL
    GROUP BY window_start, book
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY n_readers DESC, book)::INT AS pos,
       book, n_readers
FROM counts
QUALIFY pos <= 10
