"""Streaming queries that replay stored tables."""
