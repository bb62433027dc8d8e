"""Queries over postings."""
