"""Fixtures for building test corpora from (doc_id, text) rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from halfstar.llm.queries import EOS_TOKEN_ID, WORD_TOKENIZER_FILE
from halfstar.llm.tokenizing import get_tokenizer_path
from tests.llm.corpora import CONFLICTING_COLUMNS, to_arrow_table


@pytest.fixture
def docs_of(spark):
    """Return a factory for three-partition DataFrames with extra columns to test name conflicts."""

    def create_docs(rows):
        docs = spark.createDataFrame(to_arrow_table(rows)).repartition(3)
        return docs.select(
            "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
        )

    return create_docs


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a factory for temporary data directories whose documents share one language label."""

    def write_corpus(rows):
        data_dir = tmp_path_factory.mktemp("corpus")
        table = to_arrow_table(rows)
        labels = to_arrow_table([(0, "xx")] * len(rows))["text"]
        pq.write_table(
            table.append_column("lang", labels), data_dir / "documents.parquet"
        )
        return str(data_dir)

    return write_corpus


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls `tokenizers` directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
