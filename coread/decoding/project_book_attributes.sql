SELECT ds, book, coalesce(attribute['name'], '') AS name, coalesce(attribute['author'], '') AS author,
       coalesce(attribute['category'], '') AS category, coalesce(attribute['status'], '') AS status,
       coalesce(attribute['cover'], '') AS cover
FROM exports
