"""Readers for the city tables and remote or GeoJSON sources."""
