"""Item-item similarity between books, based on shared readers."""
