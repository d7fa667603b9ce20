"""Feature selection for the final models."""
