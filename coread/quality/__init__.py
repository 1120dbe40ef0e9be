"""Data quality checks for a run's inputs, output files and model."""
