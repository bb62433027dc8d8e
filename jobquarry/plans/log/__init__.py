"""Queries over the sighting log."""
