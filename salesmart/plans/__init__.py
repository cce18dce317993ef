"""Warehouse stages, the pipeline runner and run log, quality checks, analytics, cube and reports."""
