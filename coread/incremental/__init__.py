"""Incrementally maintained tables. Loads are idempotent and safe to retry after an interruption."""
