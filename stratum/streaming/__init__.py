"""Structured Streaming jobs: continuous file loads and streams over the raw booking log."""
