"""Structured Streaming jobs over the click log and the item snapshot log."""
