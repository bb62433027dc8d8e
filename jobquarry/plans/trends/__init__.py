"""Time series queries over postings."""
