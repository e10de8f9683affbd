"""Structured Streaming jobs over late leg deliveries."""
