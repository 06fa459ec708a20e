"""Readers and writers: raw tables, CSV and JSON loads, published tables."""
