"""Structured Streaming scorer for request bodies."""
