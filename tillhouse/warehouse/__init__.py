"""Warehouse storage layer: table reads, writes and access control."""
