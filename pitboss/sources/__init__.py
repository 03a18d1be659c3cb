"""Readers, feed decoding and publishing, and stored tables."""
