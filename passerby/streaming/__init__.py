"""Structured Streaming loads over a landing folder of delivered files."""
