"""Shared fixtures that provide tokenizer file paths."""

import pytest

from sojourn.llm.queries import (
    BYTE_TOKENIZER,
    PIECE_TOKENIZER,
    WORD_TOKENIZER,
    tokenizer_path,
)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def piece_tokenizer() -> str:
    return tokenizer_path(PIECE_TOKENIZER)
