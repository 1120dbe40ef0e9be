SELECT ds, reader, book, via_device FROM recent_reads
