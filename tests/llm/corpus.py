"""Small synthetic test corpora, including deliberate edge cases."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row line lines holder cuts found label count row_key carried".split()
)


def generate_text(seed: int, num_words: int, vocab_size: int = 3_000) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)

    def random_word() -> str:
        word_id = int(vocab_size ** rng.random())
        return "".join("bdfgklmnpr"[int(d)] + "aeiou"[int(d) % 5] for d in str(word_id))

    return " ".join(random_word() + "." * (i % 11 == 10) for i in range(num_words))


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \n\t\r\n", None),
    (None, "A document without an id.", "b"),
    (None, None, None),
    (4, "The same row twice.", "b"),
    (4, "The same row twice.", "b"),
    (5, "One id,", "c"),
    (5, "two texts.", "c"),
    (-6, "ÉCOLE école 中文 🎵\x00\x0b\x85  <|endoftext|>  it's\r\n\r\n", "d"),
    (7, "x" * 30_000, "d"),
    (8, generate_text(8, 12_000), "e"),
]


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from (doc_id, text, source) tuples or from texts numbered from 0."""
    records = [
        row if isinstance(row, tuple) else (i, row, "site")
        for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(records, SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})
