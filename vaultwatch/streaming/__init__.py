"""Structured Streaming jobs: catalog views kept current, and live sample pipelines."""
