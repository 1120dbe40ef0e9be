SELECT reader, book, phone_udid, event_id, client_time,
       min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS n_copies
FROM reads
GROUP BY ALL
