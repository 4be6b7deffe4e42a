"""Streaming upkeep of keyed tables from arriving rows."""
