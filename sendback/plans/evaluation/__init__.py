"""Evaluate the stored predictions of past models."""
