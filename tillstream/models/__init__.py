"""Models trained on archived sales."""
