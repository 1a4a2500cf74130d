from collections.abc import Callable

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tablewarden.llm.bpe import Tokenizer
from tablewarden.llm.encoders import tokenizer_file
from tablewarden.llm.jobs import BYTE_LEVEL_FILE, PIECE_FILE
from tablewarden.sources.tables import small_table
from tests.llm.texts import CONFLICTING_COLUMNS


@pytest.fixture(scope="session")
def crowded(spark) -> Callable[..., DataFrame]:
    """Return a factory for three-partition DataFrames with extra columns that collide with operator column names."""

    def build_df(rows, schema="doc_id long, text string"):
        df = small_table(spark, rows, schema).repartition(3)
        return df.select(
            "*",
            *(
                lit("extra").alias(name)
                for name in CONFLICTING_COLUMNS
                if name not in df.columns
            )
        )

    return build_df


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="session")
def byte_library() -> tokenizers.Tokenizer:
    """Load the reference byte-level tokenizer, configured to encode special tokens as plain text."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(tokenizer_file(BYTE_LEVEL_FILE))
    )
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer


@pytest.fixture(scope="session")
def piece_library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_file(PIECE_FILE))
    )
