"""Audits of the history tables: row counts, change history and integrity checks."""
