"""Batch jobs that store their results: loads, refreshes, appends and the full run."""
