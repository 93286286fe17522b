"""Readers and writers for input tables, CSV exports, the warehouse and scratch storage."""
