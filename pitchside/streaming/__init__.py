"""Structured Streaming jobs over feed files arriving whole, in any order."""
