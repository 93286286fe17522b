"""Turn inconsistent transaction and sales exports into a warehouse, reports and models on Spark."""

__version__ = "0.1.0"
