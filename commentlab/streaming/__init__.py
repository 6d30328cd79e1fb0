"""Structured Streaming jobs whose results are unaffected by batch size, late data or restarts."""
