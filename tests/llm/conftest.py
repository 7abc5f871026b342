"""Fixtures for the corpus tests."""

import pytest

from meterflow.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    """The default byte-level vocabulary."""
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer(vocabulary):
    """The reference tokenizer from the ``tokenizers`` library, for encoding whole texts."""
    return vocabulary.tokenizer()
