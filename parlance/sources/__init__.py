"""Readers: landed tables, JDBC by key range, the paged REST API and JSON payloads."""
