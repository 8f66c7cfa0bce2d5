"""Readers and writers for the marketplace exports and derived tables."""
