"""Batch jobs that read and write caller-provided topics and tables."""
