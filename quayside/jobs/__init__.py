"""Batch jobs that update stored state or published tables. Each is safe to rerun."""
