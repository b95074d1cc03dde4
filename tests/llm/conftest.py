"""Fixtures for the corpus operators."""

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tillsight.llm.tokenizer import read_tokenizer_definition


@pytest.fixture
def odd(table):
    return with_conflicting_columns(
        table(make_edge_case_documents(), DOCUMENT_SCHEMA).repartition(3)
    )


@pytest.fixture
def nothing(table):
    return table([], DOCUMENT_SCHEMA)


@pytest.fixture
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_definition())
