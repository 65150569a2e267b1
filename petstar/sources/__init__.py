"""Sources: the flat sales table, CSV delivery files and JDBC tables."""

from petstar.sources.tables import read_table

__all__ = ["read_table"]
