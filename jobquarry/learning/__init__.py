"""Spark ML models trained on job postings."""
