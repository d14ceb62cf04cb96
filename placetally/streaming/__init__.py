"""Structured Streaming jobs over the tweet topic, the input folder and the result topic."""
