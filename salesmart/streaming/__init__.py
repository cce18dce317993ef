"""Incremental and streaming maintenance of the silver order lines."""
