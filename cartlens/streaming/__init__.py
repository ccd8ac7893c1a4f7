"""Structured Streaming jobs: delivered files and purchase rows as streams."""
