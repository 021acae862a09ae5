"""Readers for landed payload tables and for the files this library writes."""
