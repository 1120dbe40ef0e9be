WITH attributes AS (
    SELECT book, unnest(map_keys(attribute)) AS attr_name, unnest(map_values(attribute)) <> '' AS filled FROM catalog
),
sizes AS (SELECT book, count(*) AS n_readers FROM recent_members GROUP BY book)
SELECT attr_name, count(*) AS n_books, count(*) FILTER (filled) AS n_filled,
       coalesce(sum(n_readers) FILTER (filled), 0) / (SELECT sum(n_readers) FROM sizes) AS read_share
FROM attributes LEFT JOIN sizes USING (book)
GROUP BY attr_name
