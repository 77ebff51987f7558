import pytest
from tokenizers import Tokenizer

from reachbook.llm.bpe import load_tokenizer
from reachbook.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY, vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_conflicting_columns
from tests.support.compare import read_table_rows


@pytest.fixture(params=[EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def rows(request):
    return request.param


@pytest.fixture
def docs(spark, rows):
    """Build a documents DataFrame from ``rows``, with extra columns to expose name collisions."""
    return with_conflicting_columns(make_documents(spark, rows))


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(sample_dir, "documents")
    }


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer(vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def byte_library():
    return Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def word_library():
    return Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
