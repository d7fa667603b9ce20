"""Encode categorical and numeric features, and evaluate their predictive power."""
