"""Readers and writers: landed tables, raw statement files, JDBC."""
