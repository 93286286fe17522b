"""Batch loads for the bronze and silver layers, star schema, data marts and purchase table."""
