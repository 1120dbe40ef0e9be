SELECT field_name, count(*) AS n_lines, count(nullif(text, '')) AS n_filled,
       count(DISTINCT nullif(text, '')) AS n_values, min(ds) AS first_ds, max(ds) AS last_ds
FROM (SELECT ds, field_name, texts[list_position(names, field_name)] AS text
      FROM (SELECT ds, names, texts, unnest(list_distinct(names)) AS field_name FROM named_parts WHERE well_formed))
GROUP BY field_name
