"""Spark SQL expression builders. Pass column names, never user-supplied values."""
