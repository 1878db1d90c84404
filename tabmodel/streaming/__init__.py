"""Structured Streaming jobs: scoring arriving files, joining late labels and
keeping metrics of a scored stream."""
