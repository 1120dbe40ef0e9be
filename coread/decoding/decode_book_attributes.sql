SELECT ds, book, map_keys(attribute) AS attr_names, map_values(attribute) AS attr_values FROM exports
