"""Readers and writers for the landing folder, state store, catalog and published tables."""
