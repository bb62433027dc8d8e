"""Structured Streaming jobs. Each call processes all available data, then stops."""
