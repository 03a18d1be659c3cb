"""Structured Streaming: window aggregates, live views and feed landing."""
