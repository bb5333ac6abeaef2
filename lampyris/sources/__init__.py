"""Readers: landed tables, vendor JSON payloads, the CSV store and the SQL store."""
