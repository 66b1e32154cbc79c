"""Structured Streaming jobs fed by the object-arrival feed of the landing store."""
