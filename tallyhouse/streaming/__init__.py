"""Restartable Structured Streaming queries for warehouse loads and running totals."""
