"""Structured Streaming jobs over landed weather-feed responses."""
