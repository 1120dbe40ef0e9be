WITH old_ids AS (SELECT kind, id, min(idx) AS old_idx FROM stored_keys GROUP BY kind, id),
new_ids AS (
    SELECT unnest(['reader', 'book']) AS kind, unnest([reader, book]) AS id FROM recent_members
    EXCEPT SELECT kind, id FROM old_ids
),
ends AS (SELECT kind, max(idx) AS greatest_idx FROM entries GROUP BY kind)
SELECT *, old_idx AS idx FROM old_ids
UNION ALL
SELECT kind, id, NULL, coalesce(greatest_idx, -1) + row_number() OVER (PARTITION BY kind ORDER BY id)
FROM new_ids LEFT JOIN ends USING (kind)
