"""Composite validation plans built from the operators."""
