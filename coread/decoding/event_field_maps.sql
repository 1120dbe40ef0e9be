SELECT ds, field_names, [texts[list_position(names, name)] FOR name IN field_names] AS field_values
FROM (SELECT *, list_sort(list_distinct(names)) AS field_names FROM named_parts WHERE well_formed)
