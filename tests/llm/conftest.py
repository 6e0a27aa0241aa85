import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from ledgerflow.llm.tokenizer import DEFAULT_VOCABULARY
from tests.llm.corpora import make_documents, write_parts


@pytest.fixture
def corpus(spark, tmp_path_factory):
    """Return a factory that writes rows as Parquet documents to a path containing a space and reads them back."""
    return lambda rows: spark.read.parquet(
        write_parts(tmp_path_factory.mktemp("corpus") / "my docs", make_documents(rows))
    )


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


@pytest.fixture(scope="session")
def token_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
