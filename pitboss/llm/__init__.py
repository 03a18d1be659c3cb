"""Operators that turn raw web text and conversations into training data."""
