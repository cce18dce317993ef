"""Reusable star-schema operators: ranking, type 2 history, joins and rollups."""
