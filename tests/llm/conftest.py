import pytest

from rowtide.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from rowtide.llm.tokens import Encoder, vocabulary_path


@pytest.fixture(scope="session")
def small_corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session", params=["small_corpus", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    """A data directory, parametrized over the typical, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def byte_encoder(spark) -> Encoder:
    return Encoder(spark, vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def word_encoder(spark) -> Encoder:
    return Encoder(spark, vocabulary_path(WORD_VOCABULARY))
