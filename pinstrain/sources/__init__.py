"""Readers of the input tables, parsers of raw CSV lines and GeoJSON, and writers of outputs."""
