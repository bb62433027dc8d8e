"""Queries over posting text."""
