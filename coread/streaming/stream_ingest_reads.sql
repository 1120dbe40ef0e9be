SELECT ds, reader, book, appid, userarea, opened_at, received_at FROM reads
