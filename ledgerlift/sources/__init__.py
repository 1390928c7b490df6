"""Readers of landed extracts: CSV text, xlsx workbooks, JDBC tables."""
