"""Schemas for the eight data sources, and readers for feeds and delivered files."""
