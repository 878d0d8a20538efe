"""Batch jobs that run operators and write tables and reports. All are safe to rerun."""
