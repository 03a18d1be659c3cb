"""Composite plans over several operators."""
