WITH decided AS (
    FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY reader, book ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT book, count(*) FILTER (op = 'add') AS n_shelved, count(*) FILTER (op = 'remove') AS n_removed,
       max(changed_at) AS last_changed_at
FROM decided
GROUP BY book
