import pytest
from tokenizers import Tokenizer

from showsift.llm import queries
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_edge_case_corpus, write_table


@pytest.fixture(scope="session")
def corpus_dir(spark, tmp_path_factory) -> str:
    rows = [
        (doc_id, text, "aa", None, None) for doc_id, text in generate_edge_case_corpus()
    ]
    return write_table(
        spark, tmp_path_factory.mktemp("corpus"), "documents", rows, DOCUMENT_SCHEMA
    )


@pytest.fixture(scope="session")
def vocabulary():
    return queries.load_production_vocabulary()


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a function that encodes a full text as token IDs and appends the EOS token ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]
