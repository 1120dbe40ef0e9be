SELECT book, name, author, category, status, first_ds, last_ds FROM catalog
