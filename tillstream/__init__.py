"""Sales analytics for a phone shop's feed, using Spark batch and Structured Streaming."""

__version__ = "0.1.0"
