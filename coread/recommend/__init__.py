"""Personalized recommendations, related-books lists and popularity charts, and their evaluation."""
