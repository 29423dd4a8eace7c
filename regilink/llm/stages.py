"""Corpus preparation stages. Each takes a SparkSession, the documents and the table directory.

All but the last stage preserve the input columns, including extra columns with any name, and
recompute ``n_chars`` if they can modify the text. Empty input produces empty output, and texts are
never truncated.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from regilink.llm.boilerplate import remove_boilerplate
from regilink.llm.decontamination import decontaminate
from regilink.llm.near_duplicates import JaccardJoin
from regilink.llm.quality import score_quality, train_quality_model
from regilink.llm.queries import read_table, sequence_layout, training_labels
from regilink.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``text``, ``required_cols`` and a struct of all non-text columns.

    The struct protects the input columns from name collisions with an operator's own columns.
    """
    return docs.select(
        "text", *required_cols, struct("*").dropFields("text").alias("carried")
    )


def _restore_columns(packed: DataFrame, docs: DataFrame) -> DataFrame:
    cols = (
        col("text") if c == "text" else col("carried")[c].alias(c) for c in docs.columns
    )
    return packed.select(*cols)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier. Without labels, all are kept.

    Null text is scored as an empty string. Duplicate rows get the same result.
    """
    model = train_quality_model(docs, training_labels(spark, folder))
    return _restore_columns(
        score_quality(_pack_passthrough_columns(docs), model).filter(
            col("predicted") == 1
        ),
        docs,
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contain only such lines.

    Null and blank texts are kept. Null sources are not counted. Duplicate rows get the same result.
    """
    cleaned = remove_boilerplate(_pack_passthrough_columns(docs, "doc_id", "source"))
    has_content = (col("n_removed") == 0) | col("text").rlike(r"\S")
    return _recompute_n_chars(_restore_columns(cleaned.filter(has_content), docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and blank texts form one cluster. Null ids sort last, and identical rows are deduplicated.
    """
    return JaccardJoin(docs).survivors()


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove benchmark passages, and drop documents that consist mostly of them.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    return _recompute_n_chars(
        decontaminate(docs, read_table(spark, folder, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each segment.

    Null or empty text yields a single end-of-text token. Every row is packed, even if its id is
    null or duplicated.
    """
    return sequence_layout(docs)


def run_stages(
    spark: SparkSession, folder: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages in order on the documents in ``folder``, materializing each result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
