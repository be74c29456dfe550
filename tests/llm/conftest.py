"""Fixtures for the text-corpus operators."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """Maker of invented prose with a given seed."""

    def make(seed: int, words: int, vocabulary: int = 400) -> str:
        r = random.Random(seed)
        return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(words))

    return make


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    found = os.environ.get("TOKENIZER_DIR")
    if not found:
        pytest.fail("TOKENIZER_DIR must name the folder with the tokenizer files")
    return found
