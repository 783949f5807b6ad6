"""Structured Streaming jobs: the layer transforms applied as data arrives."""
