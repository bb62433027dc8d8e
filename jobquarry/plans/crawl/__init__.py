"""Queries over crawled pages."""
