"""Readers and writers for input tables, databases, exports and tables persisted between runs."""
