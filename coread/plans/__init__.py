"""The nightly batch pipeline: its three jobs, their orchestration, and backfills for missed runs."""
