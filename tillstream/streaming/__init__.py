"""Structured Streaming jobs. Each takes its topics, tables and checkpoints from the caller."""
