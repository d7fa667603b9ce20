"""Validate, tune and apply the models."""
