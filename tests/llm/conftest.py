"""Shared fixture for the test corpus directory."""

import pytest


@pytest.fixture(scope="session")
def corpus(shop: str) -> str:
    """Path to a dataset with a few hundred documents, embeddings, pages and conversations."""
    return shop
