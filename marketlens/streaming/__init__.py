"""Structured Streaming jobs over delivered bars."""
