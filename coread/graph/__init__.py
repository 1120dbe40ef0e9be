"""Algorithms that look beyond direct neighbours in the book similarity graph and the reader-book graph."""
