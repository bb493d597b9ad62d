"""Readers: tables, the zone lookup, the trip feed and the trip archive."""
