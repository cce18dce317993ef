"""Scalar column expressions and the named sales measures."""
