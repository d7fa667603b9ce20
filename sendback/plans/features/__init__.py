"""Feature tables for the models, and a standalone report for each feature group."""
