"""Queries that score, rank and publish postings."""
