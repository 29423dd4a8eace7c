import pytest
from tokenizers import Tokenizer

from regilink.llm.tokens import default_tokenizer
from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with nulls, blanks, duplicates, very long texts and conflicting column names."""
    return corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.EDGE_CASE_ROWS)
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return corpus.documents(spark, [])


@pytest.fixture(scope="session")
def generated_texts(spark, generated) -> dict[int, str]:
    df = spark.read.parquet(f"{generated}/documents.parquet").select("doc_id", "text")
    return dict(df.collect())


@pytest.fixture(scope="session")
def token_ids():
    """Return a function that encodes text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
