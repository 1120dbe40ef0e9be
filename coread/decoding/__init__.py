"""Decode raw tables into typed tables so that downstream jobs do not need to parse text."""
