"""Book recommendations from reading logs, built on PySpark.

Two books are similar when the same people read them. The library parses raw logs into read events,
computes pairwise book similarity, and builds, validates and maintains the resulting recommendation lists.
"""

__version__ = "0.1.0"
