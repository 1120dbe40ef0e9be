WITH pairs AS (
    SELECT book1, book2, max(sim) FILTER (run_date = DATE '2019-07-29') AS old_sim,
           max(sim) FILTER (run_date = DATE '2019-07-30') AS new_sim
    FROM window_pairs
    WHERE n_days = 30 AND run_date >= DATE '2019-07-29' AND book1 < book2
    GROUP BY book1, book2
)
SELECT book1, book2,
       CASE WHEN old_sim IS NULL THEN 'insert' WHEN new_sim IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       old_sim, new_sim
FROM pairs
WHERE old_sim IS DISTINCT FROM new_sim
